"""Dealing a corpus into blocks that ask each other about hashed keys.

A block is a part of the texts that fits in one task.  It sends its different
keys, sorted, to the tasks that merge them; each merges one range of the keys
of all blocks and sends an answer for every key back.  However often a key
occurs, a block sends it once, and no task ever sees all keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(docs: DataFrame, text_col: str, block_bytes: int) -> int:
    """Number of blocks that hold about ``block_bytes`` of text each, however large the corpus is."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return 1 + size // block_bytes


def planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes first, then all second ones: a shuffle compresses high bytes away."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`planes` packed."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def deal(block: int, buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A block's sorted keys and what belongs to them, one row for each range of keys that some task merges."""
    bounds = (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets)
    cuts = np.searchsorted(keys >> np.uint64(32), bounds)
    rows = [(bucket, block, planes(np.diff(keys[a:b], prepend=np.uint64(0))),
             *(planes(column[a:b]) for column in columns.values()))
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    names = ["bucket", "block", "keys", *columns]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * (1 + len(columns))]
    return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * len(names), kinds)], names)


def dealt_keys(table: pa.Table) -> list[np.ndarray]:
    """The keys in each row of :func:`deal`."""
    return [np.cumsum(from_planes(steps, np.uint64), dtype=np.uint64) for steps in table.column("keys").to_pylist()]
