"""Removal of passages that an earlier document already has, exact to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Equal strings are found by sorting suffixes by
their polynomial prefix hashes, but only a small share of them: in every string
of ``length`` bytes the anchor, the place with the smallest hash of the next few
bytes, depends on the string alone, so equal strings have equal anchors.  All
neighbouring strings with the same anchor form one context.

Documents are dealt into blocks.  Each block sends its different contexts, in
the order of their anchors, to the tasks that merge them:

1. A context that an earlier document has as a whole is removed as a whole.
2. Where an anchor stands in different contexts, the strings of these contexts
   are sent and merged one by one, which settles the ends of repeated passages.

However often a passage occurs, a block sends it once.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import block_count, deal, dealt_keys, from_planes

ANCHOR_BYTES = 20
SLICE = 1 << 18  # bytes hashed at a time, so that the arrays stay in the processor's cache
EARLIER, CONTESTED = 1, 2
LAST_ID = np.iinfo(np.int64).max

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    """Powers of the base and of its inverse, and two random numbers for each byte value."""
    if not _powers:
        count = SLICE + 4096
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            _powers[name] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count, base))), dtype=np.uint64)
        _powers["byte"], _powers["check"] = np.random.default_rng(50).integers(1, 1 << 63, (2, 256), np.uint64)
    return _powers


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


class Block:
    """The texts of one block, joined, and the contexts of their strings of ``length`` bytes."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([0, *map(len, texts)])
        parts = [self._contexts(at) for at in range(0, max(0, len(self.data) - length + 1), SLICE)]
        empty = [np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)]
        #: First and last string of each context, the hash of its anchor, and of itself with the anchor's place.
        self.first, self.last, anchors, wholes = (np.concatenate(side) for side in zip(empty, *parts))
        self.ids = ids[np.searchsorted(self.ends, self.first, side="right") - 1] if len(ids) else ids
        order = np.lexsort((self.ids, wholes, anchors))
        anchors, wholes = anchors[order], wholes[order]
        new_anchor, new = np.ones(len(order), bool), np.ones(len(order), bool)
        new_anchor[1:] = anchors[1:] != anchors[:-1]
        new[1:] = new_anchor[1:] | (wholes[1:] != wholes[:-1])
        #: Smallest id of the different contexts, in anchor order, and which of them each context is.
        self.least = self.ids[order][new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        #: The different anchors. One with several contexts is contested whatever the other blocks have, so its
        #: contexts are not sent: however common a phrase is, a block sends one entry for its anchor.
        first = np.flatnonzero(new_anchor[new])
        self.contexts = np.diff(first, append=len(self.least))
        self.anchors = anchors[new_anchor]
        self.wholes = np.where(self.contexts == 1, wholes[new_anchor], np.uint64(0))
        self.earliest = np.where(self.contexts == 1, self.least[first], LAST_ID)

    def _contexts(self, at: int) -> tuple[np.ndarray, ...]:
        table, length = _tables(), self.length
        data = self.data[at:at + SLICE + length - 1]
        strings = len(data) - length + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table["byte"][data] * table["up"][:len(data)])))
        grams = len(data) - ANCHOR_BYTES + 1
        hashes = _mixed((sums[ANCHOR_BYTES:] - sums[:grams]) * table["down"][:grams])
        place = np.uint64((1 << (SLICE + length).bit_length()) - 1)
        least = (hashes & ~place) | np.arange(grams, dtype=np.uint64)  # equal hashes: the leftmost place
        width, wanted = 1, length - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & place).astype(np.int64)
        # Strings that start in the last bytes of a document would reach into the next one.
        inside = np.zeros(strings + 1, np.int32)
        begins, ends = self.ends[:-1] - at, self.ends[1:] - at - length + 1
        some = (ends > begins) & (ends > 0) & (begins < strings)
        np.add.at(inside, np.maximum(begins[some], 0), 1)
        np.add.at(inside, np.minimum(ends[some], strings), -1)
        inside = np.cumsum(inside[:-1]) > 0
        border = np.ones(strings + 1, bool)
        border[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        first, last = np.flatnonzero(border[:-1] & inside), np.flatnonzero(border[1:] & inside)
        whole = (sums[last + length] - sums[first]) * table["down"][first]
        shape = ((anchor[first] - first) << 32 | (last - first)).astype(np.uint64)
        # 48 bits of each hash will do: different anchors with an equal one only cost a closer look, and equal contexts
        # have both hashes in common.
        kept = ~np.uint64(0xFFFF)
        return first + at, last + at, hashes[anchor[first]] & kept, _mixed(whole ^ _mixed(shape)) & kept

    def flags(self, answers: np.ndarray) -> np.ndarray:
        """Flags of the different contexts, given those of the different anchors."""
        return np.repeat(np.where(self.contexts == 1, answers, CONTESTED), self.contexts)

    def strings(self, flags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, hash, check hash and id of the strings of contested contexts, as their first document has them."""
        chosen = np.flatnonzero((flags[self.which] == CONTESTED) & (self.ids == self.least[self.which]))
        counts = (self.last - self.first)[chosen] + 1
        starts = np.arange(counts.sum()) + np.repeat(self.first[chosen] - np.cumsum(counts) + counts, counts)
        hashes, checks, table = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64), _tables()
        for i in range(self.length):
            data = self.data[starts + i]
            hashes += table["byte"][data] * table["up"][i]
            checks = (checks + table["check"][data]) * _MIX
        return starts, _mixed(hashes), checks >> np.uint64(32), np.repeat(self.ids[chosen], counts)


def _distinct(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different strings in order (hash, check hash, smallest id), and which of them each string is."""
    order = np.lexsort((ids, checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return hashes[order][new], checks[order][new], ids[order][new], which


def _merge(table: pa.Table) -> pa.Table:
    """Merge the entries of all blocks for one range of keys; a flag for each entry goes back to its block.

    ``EARLIER``: another block has the same entry from a smaller id.
    ``CONTESTED``: no, but the anchor also stands in a different context.
    """
    read = lambda name, kind: [from_planes(x, kind) for x in table.column(name).to_pylist()]
    parts = dealt_keys(table)
    keys, ids = np.concatenate(parts), np.concatenate(read("ids", np.int64))
    wholes = np.concatenate(read("wholes", np.uint64))
    order = np.lexsort((ids, wholes, keys))
    keys, wholes, ids = keys[order], wholes[order], ids[order]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
    new = new_key | np.concatenate(([True], wholes[1:] != wholes[:-1]))
    spread = lambda starts, values: np.repeat(values, np.diff(starts, append=len(keys)))
    firsts, first_keys = np.flatnonzero(new), np.flatnonzero(new_key)
    earlier = spread(firsts, ids[firsts]) < ids
    several = spread(first_keys, np.add.reduceat(new.astype(np.int32), first_keys) > 1)
    flags = np.empty(len(keys), np.uint8)
    flags[order] = np.where(earlier, EARLIER, np.where(several, CONTESTED, 0))
    ends = np.cumsum([0, *map(len, parts)])
    pa.default_memory_pool().release_unused()
    return pa.table([table.column("block"), table.column("bucket"),
                     pa.array([flags[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["block", "bucket", "flags"])


def _answer(table: pa.Table) -> np.ndarray:
    """The flags of a block's entries, in the order in which it sent them."""
    rows = sorted(zip(table.column("bucket").to_pylist(), table.column("flags").to_pylist()))
    return np.frombuffer(b"".join(flags for _, flags in rows), np.uint8)


def _load(table: pa.Table, id_col: str, text_col: str, length: int) -> tuple[pa.Table, Block]:
    """The rows of a block in an order that each reading gives anew, and their contexts."""
    ids = table.column(id_col).cast(pa.int64()).fill_null(LAST_ID).to_numpy()
    texts = [text or b"" for text in table.column(text_col).cast(pa.binary()).to_pylist()]
    order = sorted(range(len(texts)), key=lambda row: (ids[row], texts[row]))
    return table.take(order), Block(ids[order], [texts[row] for row in order], length)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = 2 << 20) -> DataFrame:
    """``docs`` without the bytes of each text that repeat an earlier document.

    A byte is removed when a string of ``length`` bytes over it also starts in
    a text with a smaller id; strings never span two texts, and are judged on
    the texts as given.  All columns stay, and ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes) are added, replacing columns of these
    names.  A binary text column keeps every other byte; in a string column,
    characters that were cut in two go as a whole.

    Null texts are empty.  Rows that share an id don't count as earlier than
    each other; null ids come after all others.  ``block_bytes`` is the text that a
    task holds at a time; the number of blocks and tasks follows from it and the size of the corpus.

    Strings are equal if their 64-bit hashes are and a second, independent one of
    32 bits confirms it; contexts if the hashes of their anchors and of all their bytes are.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must be over {ANCHOR_BYTES}")
    count = block_count(docs, text_col, block_bytes)
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64(id_col), F.lit(count)).cast("int")).repartition(count, "__block")
    entries = "bucket int, block int, keys binary, wholes binary, ids binary"
    flags = "block int, bucket int, flags binary"

    def send_contexts(table: pa.Table) -> pa.Table:
        table, block = _load(table, id_col, text_col, length)
        return deal(table.column("__block")[0].as_py(), count, block.anchors, wholes=block.wholes, ids=block.earliest)

    def send_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, block = _load(table, id_col, text_col, length)
        _, hashes, checks, ids = block.strings(block.flags(_answer(answers)))
        hashes, checks, ids, _ = _distinct(hashes, checks, ids)
        return deal(table.column("__block")[0].as_py(), count, hashes, wholes=checks, ids=ids)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, block = _load(table, id_col, text_col, length)
        by_step = lambda step: _answer(answers.filter(pa.compute.equal(answers.column("step"), step)))
        return _without_repeats(table.drop(["__block"]), block, block.flags(by_step(1)), by_step(2), text_col)

    # All three passes read the same columns, so that Spark shuffles the texts once and reuses them.
    merge = lambda sent: sent.repartition(count, "bucket").groupBy("bucket").applyInArrow(_merge, flags)
    back = lambda answers: answers.repartition(count, "block").groupBy("block")
    merged = merge(dealt.groupBy("__block").applyInArrow(send_contexts, entries))
    strings = merge(dealt.groupBy("__block").cogroup(back(merged)).applyInArrow(send_strings, entries))
    answers = merged.withColumn("step", F.lit(1)).unionAll(strings.withColumn("step", F.lit(2)))
    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return dealt.groupBy("__block").cogroup(back(answers)).applyInArrow(cut, schema)


def _without_repeats(table: pa.Table, block: Block, flags: np.ndarray, string_flags: np.ndarray, text_col: str) -> pa.Table:
    gone = (flags[block.which] == EARLIER) | (block.least[block.which] < block.ids)
    starts, hashes, checks, ids = block.strings(flags)
    _, _, least, which = _distinct(hashes, checks, ids)
    starts = starts[(string_flags[which] == EARLIER) | (least[which] < ids)]
    change = np.zeros(len(block.data) + 1, np.int32)
    for begins, ends in ((block.first[gone], block.last[gone]), (starts, starts)):
        np.add.at(change, begins, 1)
        np.subtract.at(change, ends + block.length, 1)
    removed = np.cumsum(change[:-1], dtype=np.int32) > 0
    kept, counts = [], []
    for a, b in zip(block.ends, block.ends[1:]):
        off = removed[a:b]
        runs = int(np.count_nonzero(off[1:] & ~off[:-1])) + int(b > a and off[0])
        kept.append(block.data[a:b][~off].tobytes() if runs else block.data[a:b].tobytes())
        counts.append((b - a, np.count_nonzero(off), runs))
    field = table.schema.field(text_col)
    if not pa.types.is_binary(field.type) and not pa.types.is_large_binary(field.type):
        kept = [text.decode("utf-8", "ignore") for text in kept]
    table = table.set_column(table.schema.get_field_index(text_col), field, pa.array(kept, field.type))
    for name, column in zip(("n_bytes", "n_removed", "n_spans"), zip(*counts)):
        table = table.append_column(name, pa.array(column, pa.int64()))
    return table
