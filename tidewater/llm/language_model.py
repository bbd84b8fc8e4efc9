"""Log-probabilities of texts under a bigram model of the whole corpus.

The model is an automaton.  A state stands for the last word; an arc for every
word that was seen after it carries the discounted log-probability of the pair,
and a failure arc to the empty state carries the weight of all others.  One
traversal of a text from left to right adds up its arcs.

The counts grow with the corpus, so no task ever holds the whole automaton.
The texts are dealt into blocks.  Each block asks for the corpus counts of the
words and pairs in its texts and builds the part of the automaton that these
texts can reach:

1. Blocks send their counts of words and pairs and get the sums of all blocks.
2. Of the blocks that hold a pair, one counts it as a different follower of its
   first word; these numbers are summed in the same way.
3. Each block builds its states and arcs, and traverses its texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import block_count, deal, dealt_keys, from_planes, planes

END = ""  # also the word before the first one
SCORES = "doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def split_words(texts: pa.ChunkedArray) -> pa.Array:
    """The words of each text with A-Z in lower case, and ``END`` after the last one."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).combine_chunks()))
    space = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, space, pa.scalar("", pa.large_string())))


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _vocabulary(batches):
    """For each batch of texts its different words, hashed, and in its first row the number of tokens."""
    for batch in batches:
        words = split_words(pa.chunked_array([batch.column(0)])).flatten()
        hashes = _hashes(words.unique()).view(np.int64)
        tokens = np.zeros(len(hashes), np.int64)
        tokens[:1] = len(words)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(tokens)], ["word", "tokens"])


class Block:
    """The tokens of one block, and its different words and pairs of neighbours."""

    def __init__(self, table: pa.Table):
        texts = split_words(table.column("text"))
        self.ends = texts.offsets.to_numpy()[1:] - texts.offsets[0].as_py()
        coded = texts.flatten().dictionary_encode()
        self.tokens = coded.indices.to_numpy().astype(np.int64)
        hashes = _hashes(coded.dictionary)
        self.size = len(hashes)
        self.end = self.tokens[-1]
        learns = np.repeat(table.column("learns").to_numpy().astype(np.int64), np.diff(self.ends, prepend=0))
        before = np.concatenate((self.tokens[-1:], self.tokens[:-1]))
        marked = np.sort((before * self.size + self.tokens) * 2 + learns)
        first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
        #: Pairs as first word * size + second word, in order.
        self.pairs = marked[first] >> 1
        pair_counts = np.add.reduceat(marked & 1, first)
        word_counts = np.bincount(self.tokens[learns == 1], minlength=self.size)
        self.firsts = self.pairs // self.size
        mixed = (hashes * np.uint64(0x9E3779B97F4A7C15))[self.firsts] ^ hashes[self.pairs % self.size]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        self.words = hashes
        keys, counts = np.concatenate((hashes, mixed)), np.concatenate((word_counts, pair_counts))
        self.order = np.argsort(keys)
        self.keys, self.counts = keys[self.order], counts[self.order]

    def totals(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts of the words and of the pairs, and which pairs this block has to count as followers."""
        found = np.empty(len(self.keys), np.int64)
        found[self.order] = _in_order(answers)
        return found[:self.size] >> 1, found[self.size:] >> 1, found[self.size:] & 1


def _in_order(answers: pa.Table) -> np.ndarray:
    rows = sorted(zip(answers.column("bucket").to_pylist(), answers.column("sums").to_pylist()))
    return np.concatenate([from_planes(sums, np.int64) for _, sums in rows])


def _add_up(table: pa.Table) -> pa.Table:
    """Sum each key's counts; a key's first block with a count is told so by an odd number: twice the sum, plus one."""
    table = table.sort_by("block")
    parts = dealt_keys(table)
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    counts = np.concatenate([from_planes(x, np.int64) for x in table.column("counts").to_pylist()])[order]
    first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
    spread = lambda values: np.repeat(values, np.diff(first, append=len(keys)))
    seen = np.cumsum(counts > 0)
    chosen = (counts > 0) & (seen - spread(seen[first] - (counts[first] > 0)) == 1)
    sums = np.empty(len(keys), np.int64)
    sums[order] = spread(np.add.reduceat(counts, first)) * 2 + chosen
    ends = np.cumsum([0, *map(len, parts)])
    pa.default_memory_pool().release_unused()
    return pa.table([table.column("block"), table.column("bucket"),
                     pa.array([planes(sums[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["block", "bucket", "sums"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                discount: float = 0.75, block_bytes: int = 6 << 20) -> DataFrame:
    """Log10-probability of each whole text under a model of the rows for which ``learn_from`` is true.

    Tokens are runs of characters other than ASCII white space, with A-Z in
    lower case, and one end of text.  A pair of neighbours seen c times after a
    word seen n times has (c - discount) / n of that word's probability; what
    the discounts leave goes to the single words, whose counts are raised by
    one, with one more unknown word.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that the model has seen), ``train_tokens`` (of all texts learned
    from), ``base_score`` (from single words alone) and ``score``.  Null texts
    are empty and have one token, the end; rows whose ``learn_from`` is null
    teach nothing.  If no row teaches, every token is unknown and scores 0.
    Repeated rows count and are returned as often as they occur.  Other columns
    are ignored.  ``block_bytes`` is the text that a task holds at a time.

    Words and pairs are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learns"))
    blocks = block_count(texts, "text", block_bytes)
    words, tokens = (texts.where("learns").select("text").mapInArrow(_vocabulary, "word long, tokens long")
                     .agg(F.count_distinct("word"), F.sum("tokens")).first())
    tokens = tokens or 0
    unseen = 1.0 / (tokens + words + 1)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    entries, sums = "bucket int, block int, keys binary, counts binary", "block int, bucket int, sums binary"

    def send_counts(table: pa.Table) -> pa.Table:
        block = Block(table)
        return deal(table.column("block")[0].as_py(), blocks, block.keys, counts=block.counts)

    def send_followers(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        chosen = block.totals(answers)[2]
        followers = np.bincount(block.firsts[chosen == 1], minlength=block.size)
        order = np.argsort(block.words)
        return deal(table.column("block")[0].as_py(), blocks, block.words[order], counts=followers[order])

    def traverse(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, step = Block(table), answers.column("step")
        word_counts, pair_counts, _ = block.totals(answers.filter(pc.equal(step, 1)))
        followers = np.empty(block.size, np.int64)
        followers[np.argsort(block.words)] = _in_order(answers.filter(pc.equal(step, 2))) >> 1
        singles = (word_counts + 1) * unseen
        backoff = np.where(word_counts > 0, discount * followers / np.maximum(word_counts, 1), 1.0)
        some = pair_counts > 0
        first, second = block.firsts[some], block.pairs[some] % block.size
        likely = (pair_counts[some] - discount) / word_counts[first] + backoff[first] * singles[second]
        arcs = dict(zip(block.pairs[some].tolist(), np.log10(likely).tolist()))
        base, failure, size = np.log10(singles), np.log10(backoff).tolist(), block.size
        emitted, scores, start = base.tolist(), [], 0
        for end in block.ends.tolist():
            state, total = int(block.end), 0.0
            for word in block.tokens[start:end].tolist():
                arc = arcs.get(state * size + word)
                total += failure[state] + emitted[word] if arc is None else arc
                state = word
            scores.append(total)
            start = end
        starts = np.concatenate(([0], block.ends[:-1]))
        rows = [table.column("doc_id"), np.diff(block.ends, prepend=0),
                np.add.reduceat((word_counts > 0)[block.tokens].astype(np.int64), starts),
                np.full(len(scores), tokens), np.add.reduceat(base[block.tokens], starts), np.array(scores)]
        return pa.table(rows, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # All passes read the same columns, so that Spark shuffles the texts once and reuses them.
    add_up = lambda sent: sent.repartition(blocks, "bucket").groupBy("bucket").applyInArrow(_add_up, sums)
    back = lambda answers: answers.repartition(blocks, "block").groupBy("block")
    counted = add_up(dealt.groupBy("block").applyInArrow(send_counts, entries))
    followed = add_up(dealt.groupBy("block").cogroup(back(counted)).applyInArrow(send_followers, entries))
    answers = counted.withColumn("step", F.lit(1)).unionAll(followed.withColumn("step", F.lit(2)))
    schema = SCORES.format(kind=texts.schema["doc_id"].dataType.simpleString())
    return dealt.groupBy("block").cogroup(back(answers)).applyInArrow(traverse, schema)
