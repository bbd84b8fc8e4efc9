"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing runs as a tree.  Every task packs the documents it reads, each into the
sequence that it fills best.  Sequences that are nearly full are finished; the
others travel on as single items, and fewer and fewer tasks pack them again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import encode, load_encoding
from tidewater.session import materialize


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: longest first, each into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item, length in zip(order := np.argsort(-lengths, kind="stable").tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return bins


def _packed(pieces: pa.StructArray, starts: np.ndarray, capacity: int, slack: int) -> pa.RecordBatch:
    """Pack items, each a run of ``pieces`` from one of ``starts`` to the next, into sequences."""
    lengths = pieces.field("length").to_numpy()
    total = np.concatenate(([0], np.cumsum(lengths)))
    bins = best_fit(np.diff(total[starts]), capacity)
    items = np.fromiter((item for group in bins for item in group), np.int64)
    counts = np.diff(starts)[items]
    # Place of every piece: its item's first piece, then one after the other.
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[:-1][items], counts)
    ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0, *map(len, bins)])]
    packed = pieces.take(pa.array(order))
    total = np.concatenate(([0], np.cumsum(lengths[order])))
    fields = {name: packed.field(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
    fields["offset"] = pa.array(total[:-1] - np.repeat(total[ends[:-1]], np.diff(ends)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.diff(total[ends]) >= capacity - slack),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))],
        ["full", "pieces"])


def _tokenise(path: str, capacity: int, end_id: int, slack: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode and cut the documents of a partition, then pack their pieces."""
        encoding = load_encoding(path)
        ids, rows, row = [], [], 0
        for batch in batches:
            ids.append(batch.column(0))
            for text in batch.column(1).to_pylist():
                tokens = np.append(encode(encoding, text), end_id).astype("<u4")
                start, end = 0, len(tokens) % capacity or capacity
                for piece in range(-(-len(tokens) // capacity)):
                    rows.append((row, piece, start, end - start, zlib.crc32(tokens[start:end])))
                    start, end = end, end + capacity
                row += 1
        if rows:
            source, *columns = np.array(rows, np.int64).T
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "offset"]
            values = [pa.concat_arrays(ids).take(pa.array(source)), pa.array(columns[0].astype(np.int32)),
                      *map(pa.array, columns[1:]), pa.array(np.zeros(len(source), np.int64))]
            yield _packed(pa.StructArray.from_arrays(values, names), np.arange(len(source) + 1), capacity, slack)
    return run


def _repack(capacity: int, slack: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the unfinished sequences of a partition once more, each as one item."""
        lists = [batch.column(0) for batch in batches if batch.num_rows]
        if lists:
            items = pa.concat_arrays(lists)
            starts = np.concatenate(([0], np.cumsum(items.value_lengths().to_numpy())))
            yield _packed(items.flatten(), starts, capacity, slack)
    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", slack: int = 8, fan_in: int = 8, task_items: int = 200_000) -> DataFrame:
    """One row per piece of a document: which tokens it holds and where it lies in which sequence.

    A document is its ids followed by ``end_id``; a null text is empty.  Longer
    documents are cut from the end into pieces of ``capacity`` tokens, so only
    the first piece may be shorter.  Sequences with at most ``slack`` free
    places are finished at once.  Each round packs the rest in ``fan_in`` times
    fewer tasks, but never more than about ``task_items`` of them in one; the
    last round finishes them all.  Repeated rows are packed like any others.

    Columns: ``doc_id``, ``piece``, ``start`` and ``length`` in tokens,
    ``ids_crc32`` of the little-endian 32-bit ids, ``sequence_id`` and the
    ``offset`` inside that sequence.  No documents give no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"full boolean, pieces array<struct<doc_id:{id_type},piece:int,start:bigint,length:bigint,"
              "ids_crc32:bigint,offset:bigint>>")
    packed = materialize(docs.select(id_col, text_col).mapInArrow(_tokenise(vocabulary, capacity, end_id, slack), schema))
    finished, tasks = [packed.where("full")], packed.rdd.getNumPartitions()
    left = packed.where("NOT full").select("pieces")
    while True:
        fewest = max(1, -(-left.count() // task_items))
        tasks = max(fewest, -(-tasks // fan_in))
        packed = left.repartition(tasks).mapInArrow(_repack(capacity, slack), schema)
        if tasks == fewest:
            finished.append(packed)
            break
        packed = materialize(packed)
        finished.append(packed.where("full"))
        left = packed.where("NOT full").select("pieces")
    sequences = finished[0]
    for more in finished[1:]:
        sequences = sequences.unionAll(more)
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset"))
