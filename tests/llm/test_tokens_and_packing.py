"""Tokenisation against the tokenizers library, packing and counts against plain Python."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import bpe, packing, token_counts
from tidewater.llm.queries import input_table

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
#: Odd texts, made up for these tests.
ODD = [None, "", "  ", "Σας ΟΔΟΣ", "it's WE'LL 'S", "İstanbul ǅ é", "<|endoftext|>a<|startoftext|> b", "日本語 🙂🙂", "a" * 3000,
       " x y\x85z\x1c 1234 ٣٤", "!!!??!!..."]


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    table = input_table(spark, odd_dir, "documents").select("text").limit(150).collect()
    texts = ODD + [r.text for r in table]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece string")


def test_word_bpe_equals_the_library(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in docs.select("text", bpe.token_digests(F.col("text"), path).alias("t")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
        assert tuple(row.t) == want, row.text


def test_packing_keeps_every_token_and_fills_sequences(docs):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, RANKS, capacity=256, task_items=20).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for row in docs.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        total += len(ids)
        found = sorted(pieces[row.doc_id])
        assert [p[0] for p in found] == list(range(-(-len(ids) // 256)))
        assert all(length == 256 for _, _, length, _ in found[1:]) and sum(p[2] for p in found) == len(ids)
        assert all(zlib.crc32(ids[start:start + length]) == crc for _, start, length, crc in found)
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * total / 256 + 1


def test_best_fit_fills_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit(np.array([], np.int64), 10) == []


def test_empty_tables(docs):
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
    assert token_counts.totals_by_limit(token_counts.length_histogram(docs.limit(0), RANKS)).count() == 0


def test_totals_for_every_limit(docs):
    rows = docs.select(token_counts.token_length(F.col("text"), RANKS).alias("n")).collect()
    lengths = [r.n for r in rows]
    table = token_counts.totals_by_limit(token_counts.length_histogram(docs, RANKS)).collect()
    assert [r.n_tokens for r in table] == sorted(set(lengths))
    for r in table:
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.docs_within, r.tokens_within, r.tokens_total) == (len(within), sum(within), sum(lengths))
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r.quantile == len(within) / len(lengths)
