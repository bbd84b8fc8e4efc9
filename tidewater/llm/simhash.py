"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at
most three bits, one of the halves differs in at most one bit, so the two share
that half with some bit blanked out.  Every fingerprint is therefore filed
under its 64 halves with one blank (32 places in each half); fingerprints that
meet under an equal key are compared in full.

Fingerprints are made distinct first, so a group of any number of copies is one
entry.  What meets under a key is linked by a tree, not by all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

HALF_BITS = 32
MOST_BITS = 3  # two halves find every pair up to here
HASH_SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of ``text``: each bit is the majority over the hashes of its word shingles.

    A-Z are lower-cased; words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes.lower changes A-Z only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start:start + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a signed long."""
    @F.pandas_udf("long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return of_texts(text)


def _near(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= most  # of signed numbers it would count the absolute value


def _tree(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect ``prints`` just as all pairs within ``most`` bits would, one fewer than members."""
    left = prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _near(left, at, most)
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                frontier.extend(found)


def _link_groups(most: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among the fingerprints of each key; rows come sorted by key."""
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            near = pairs[_near(prints[pairs], prints[pairs + 1], most)]
            found = [(prints[near], prints[near + 1])]
            for at in np.flatnonzero(sizes > 2):
                found.extend(_tree(prints[starts[at]:starts[at + 1]], most))
            a, b = (np.concatenate(side) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if done:
                yield from links(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield from links(keys, prints)
    return link


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a < b`` between distinct fingerprints (column ``print``) that connect all near ones.

    Two fingerprints within ``most_bits`` of each other are always joined by a
    path of such links; no link joins fingerprints further apart.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"two halves find at most {MOST_BITS} differing bits")
    low = (1 << HALF_BITS) - 1
    half = lambda place: (F.shiftrightunsigned("print", HALF_BITS) if place >= HALF_BITS
                          else F.col("print").bitwiseAND(F.lit(low)))
    blanked = [half(place).bitwiseAND(F.lit(low ^ (1 << place % HALF_BITS))).bitwiseOR(F.lit(place << HALF_BITS))
               for place in range(2 * HALF_BITS)]
    filed = prints.select(F.explode(F.array(*blanked)).alias("key"), "print")
    return (filed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_link_groups(most_bits), "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both are
    plain aggregates and joins, and every round is checkpointed.
    """
    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        # Rows are (node, neighbour); the small step only looks at smaller neighbours.
        sides = both.select(F.col("a").alias("node"), F.col("b").alias("other"))
        least = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = sides.join(least, "node")
        if larger:
            return moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
        own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        rest = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
        return own.unionAll(rest).where(F.col("a") != F.col("b")).distinct()

    edges, before = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        edges = materialize(towards_least(towards_least(edges, True), False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (smallest id of its group) for every row of ``docs``.

    Documents are in one group when a chain of fingerprints, each within
    ``most_bits`` bits of the next, joins them.  Null and empty texts have
    fingerprint 0 and are grouped like any other.  A null id never names a
    group that has another; repeated rows stay repeated.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("print")))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    roots = components(near_links(distinct.select("print"), most_bits))
    named = (distinct.join(roots, F.col("print") == F.col("node"), "left")
             .select("print", "least_id", F.coalesce("root", "print").alias("root")))
    groups = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_print = named.join(groups, "root").select("print", "component_id")
    # Adaptive execution splits the rows of a fingerprint that very many documents share.
    return marked.join(by_print, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with only the row of the smallest id left of each group of near-duplicates.

    Rows that share this id all stay; of rows without an id, those in groups
    without any id stay.
    """
    kept = (near_duplicate_groups(docs, id_col, text_col, shingle_words, most_bits)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("__id")).distinct())
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__id"]), "left_semi")
