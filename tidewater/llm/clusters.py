"""K-means in whole numbers, exact to the last vector.

Vectors are turned once by the main axes of the data (their principal
components), so that a few leading coordinates hold most of every distance.
Only those and the length of the rest are kept.  For a vector and a centroid,
the distance of the leading coordinates plus the squared difference of the two
remaining lengths is never more than the true distance, so most centroids are
ruled out without a look at the other coordinates.  What is left is compared in
whole numbers, and ties go to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

LARGEST = 1 << 26  # components up to this keep squared distances of many dimensions within 63 bits


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of each vector with ``size`` components, none of them null or not finite."""
    doubles = F.transform(vector_col, lambda x: x.cast("double"))
    fit = F.col(vector_col).isNotNull() & (F.size(vector_col) == size) & F.forall(
        doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(doubles, lambda x: F.floor(x * scale))
    safe = F.when(F.forall(doubles, lambda x: F.abs(x * scale) < LARGEST), whole).otherwise(
        F.raise_error(F.lit(f"a component is over {LARGEST // scale}")))
    return vectors.where(fit).select(F.col(id_col).alias("vec_id"), safe.alias("v"))


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)


def main_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The data's principal components as columns, the widest first.

    Each task adds up its vectors and products; only sums over all rows, whose number depends on ``size``
    alone, reach the driver.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack((_matrix(batch.column(0), size, np.float64), np.ones((batch.num_rows, 1))))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("v").mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total"))
    total = np.zeros((size + 1) ** 2)
    for place, value in sums.collect():
        total[place] = value
    total = total.reshape(size + 1, size + 1)
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    return np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1][:, ::-1]


def rotated(vectors: np.ndarray, axes: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``lead`` coordinates along the axes, and the length of what they leave out."""
    turned = vectors @ axes
    return turned[:, :lead], np.sqrt((turned[:, lead:] ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones the first."""
    centre_leading, centre_rest = rotated(centroids.astype(np.float64), axes, leading.shape[1])
    bounds = ((leading ** 2).sum(axis=1)[:, None] - 2 * leading @ centre_leading.T + (centre_leading ** 2).sum(axis=1)
              + (rest[:, None] - centre_rest) ** 2)
    # Room for rounding: both sides are sums of squares up to the size of the vectors themselves.
    scale = (leading ** 2).sum(axis=1) + rest ** 2
    bounds -= 1e-9 * (scale[:, None] + (centre_leading ** 2).sum(axis=1) + centre_rest ** 2) + 1e-6
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        found = ((vectors[open_] - centroid) ** 2).sum(axis=1)
        better = (found < distance[open_]) | ((found == distance[open_]) & (number < cluster[open_]))
        cluster[open_[better]], distance[open_[better]] = number, found[better]
    return cluster, distance


def _assigned(size: int, lead: int, centroids: np.ndarray, axes: np.ndarray, batch: pa.RecordBatch):
    vectors = _matrix(batch.column("v"), size, np.int64)
    return vectors, *nearest(vectors, _matrix(batch.column("lead"), lead, np.float64),
                             batch.column("rest").to_numpy(), centroids, axes)


def cluster_sums(points: DataFrame, size: int, lead: int, centroids: np.ndarray,
                 axes: np.ndarray) -> dict[int, list[int]]:
    """For each cluster the sums of its vectors' components, then their number and the sum of their distances."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), size + 2), np.int64)
        for batch in batches:
            vectors, cluster, distance = _assigned(size, lead, centroids, axes, batch)
            np.add.at(totals, cluster, np.column_stack((vectors, np.ones(len(vectors), np.int64), distance)))
        number, place = np.divmod(np.arange(totals.size), size + 2)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(totals.ravel())],
                                         ["cluster", "place", "total"])

    sums = (points.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found: dict[int, list[int]] = {number: [0] * (size + 2) for number in range(len(centroids))}
    for row in sums.collect():  # clusters x components, whatever the number of vectors
        found[row.cluster][row.place] = int(row.total)
    return found


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, first: Callable[[Column], Column],
                    id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 256,
                    lead: int = 12) -> DataFrame:
    """The cluster of each vector after ``rounds`` of moving the centroids, and how tight the clusters are.

    Components become ``floor(scale * x)``.  The first centroids are the
    ``clusters`` vectors with the smallest ``first(id)``; equal ones go by their
    components.  In each round every vector joins its nearest centroid, and each
    centroid moves to the floor of its vectors' mean; one without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all vectors) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).
    Vectors that are null, have another number of components or have one that is
    null or not finite are left out.  With fewer vectors than ``clusters`` each
    starts a cluster; without any there are no rows.  Repeated rows count as
    often as they occur.  A component over 2**26 / scale raises an error, since
    distances would not fit a long.  Other columns are ignored.
    """
    whole = whole_vectors(vectors, id_col, vector_col, size, scale)
    axes = main_axes(whole, size)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotated(_matrix(batch.column("v"), size, np.float64), axes, lead)
            lists = pa.ListArray.from_arrays(np.arange(0, leading.size + 1, lead, dtype=np.int32), leading.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v").cast(pa.list_(pa.int32())), lists,
                                              pa.array(rest)], ["vec_id", "v", "lead", "rest"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    points = materialize(whole.mapInArrow(turn, f"vec_id {kind}, v array<int>, lead array<double>, rest double"))
    starts = points.select("v").orderBy(first(F.col("vec_id")), "v").limit(clusters).collect()
    centroids = np.array([row.v for row in starts], np.int64).reshape(-1, size)
    result = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result)
    for _ in range(rounds):
        sums = cluster_sums(points, size, lead, centroids, axes)
        centroids = np.array([[part // sums[n][size] for part in sums[n][:size]] if sums[n][size] else centroid.tolist()
                              for n, centroid in enumerate(centroids)], np.int64)
    sums = cluster_sums(points, size, lead, centroids, axes)
    inertia = np.array([sums[n][-1] for n in range(len(centroids))], np.int64)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(size, lead, centroids, axes, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(cluster), inertia.sum())), digests.take(pa.array(cluster))],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return points.mapInArrow(describe, result)
