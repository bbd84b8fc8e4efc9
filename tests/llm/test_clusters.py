"""Exact clustering against a plain loop over all centroids, on made-up vectors."""

import hashlib
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, distance string, lead string"


def _plain(rows, clusters, rounds, size):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
             if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: hashlib.sha256(f"{'' if row[0] is None else row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda row: (key(row), row[1]))[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in whole]
    inertia = {n: sum(d for _, c, d in found if c == n) for n in range(len(centroids))}
    return [(i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for i, c, d in found]


def _rows():
    random.seed(8)
    centres = [[random.gauss(0, 2) for _ in range(6)] for _ in range(5)]
    rows = [(n, [random.gauss(x, 0.3) for x in random.choice(centres)], "", "") for n in range(150)]
    rows += [(n, [round(x) / 2 for x in rows[n % 7][1]], "", "") for n in range(150, 200)]  # ties
    return [*rows, *rows[:9], (None, rows[3][1], "", ""), (300, None, "", ""), (301, [], "", ""), (302, [1.0] * 5, "", ""),
            (303, [1.0] * 5 + [None], "", ""), (304, [1.0] * 5 + [float("nan")], "", ""),
            (305, [float("-inf")] + [1.0] * 5, "", ""), (306, [1000.0] * 6, "", "")]


def _cluster(vectors, clusters, rounds=3, lead=2):
    first = lambda vec_id: F.sha2(F.coalesce(vec_id.cast("string"), F.lit("")), 256)
    return cluster_vectors(vectors, clusters, rounds, first, size=6, lead=lead)


@pytest.mark.parametrize("clusters,lead", [(12, 2), (12, 6), (1, 3), (500, 2)])
def test_clusters_equal_the_plain_loop(spark, clusters, lead):
    rows = spark.createDataFrame(_rows(), SCHEMA).collect()  # components as 32-bit numbers
    found = _cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, lead=lead).collect()
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(_plain(rows, clusters, 3, 6), key=order)


def test_no_vectors_give_no_rows_and_huge_components_an_error(spark):
    assert _cluster(spark.createDataFrame([(1, None, "", "")], SCHEMA), 3).count() == 0
    with pytest.raises(PySparkException, match="component is over"):
        _cluster(spark.createDataFrame([(1, [1e30] * 6, "", "")], SCHEMA), 3).count()
