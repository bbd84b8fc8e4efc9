"""Text likelihoods against a plain model with dictionaries, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, learns boolean, score string, block string"


def _plain(rows, discount=0.75):
    """The same probabilities from counters over all texts."""
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]
    singles, pairs = Counter(), Counter()
    for _, text, learns, *_ in rows:
        if learns:
            singles.update(words(text))
            pairs.update(zip(["", *words(text)], words(text)))
    followers = Counter(first for first, _ in pairs)
    total = sum(singles.values())
    single = lambda word: (singles[word] + 1) / (total + len(singles) + 1)

    def chance(first, word):
        if not singles[first]:
            return single(word)
        seen = max(pairs[first, word] - discount, 0)
        return (seen + discount * followers[first] * single(word)) / singles[first]

    for doc_id, text, *_ in rows:
        found = words(text)
        yield (doc_id, len(found), sum(singles[word] > 0 for word in found), total,
               sum(math.log10(single(word)) for word in found),
               sum(math.log10(chance(*pair)) for pair in zip(["", *found], found)))


def _rows():
    random.seed(3)
    some = ["Sea", "sea", "tide", "É", "é", "a b", "moon", "x" * 3000, "the"]
    made = [" ".join(random.choices(some, k=random.randint(0, 40))) for _ in range(60)]
    made += [None, "", " \t\n", "\x0btide\x0c tide\r\n", "unheard of", made[0], made[0]]
    rows = [(number, text, number % 3 > 0, "s", "b") for number, text in enumerate(made)]
    return rows + [rows[4], (None, "the sea", None, None, None)]


def _close(found, wanted):
    order = lambda rows: sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[5]))
    for got, want in zip(order(found), order(wanted), strict=True):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:])


@pytest.mark.parametrize("block_bytes", [500, 1 << 23])
def test_scores_equal_the_plain_model_whatever_the_blocks(spark, block_bytes):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    _close([tuple(row) for row in score_texts(docs, F.col("learns"), block_bytes=block_bytes).collect()], list(_plain(rows)))


def test_no_text_to_learn_from_and_no_text_at_all(spark):
    rows = [(1, "one two", False, "", ""), (2, None, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r.n_known, r.train_tokens, r.score) for r in score_texts(docs, F.col("learns")).collect()] == [(0, 0, 0.0)] * 2
    assert score_texts(docs.where("false"), F.col("learns")).count() == 0


def test_probabilities_of_the_first_word_sum_to_one(spark):
    """A text of one word that nothing follows but the end: dividing by the end's chance leaves the word's own."""
    taught = [(0, "tide sea tide", True, "", ""), (1, "sea moon", True, "", ""), (2, "", True, "", "")]
    asked = [(3 + n, word, False, "", "") for n, word in enumerate(["", "tide", "sea", "moon", "new"])]
    found = {r.doc_id: 10 ** r.score for r in score_texts(spark.createDataFrame(taught + asked, SCHEMA), F.col("learns")).collect()}
    single = lambda count: (count + 1) / (8 + 4 + 1)
    # How often "tide", "sea" and "moon" occur, end a text, and are followed by different words.
    end = [(max(ends - 0.75, 0) + 0.75 * kinds * single(3)) / count for count, ends, kinds in ((2, 1, 2), (2, 0, 2), (1, 1, 1))]
    after = [found[4 + n] / chance for n, chance in enumerate([*end, single(3)])]
    assert found[3] + sum(after) == pytest.approx(1)


def test_known_neighbours_make_unseen_texts_likelier(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, ~test).join(docs.where(test).select("doc_id"), "doc_id")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base
