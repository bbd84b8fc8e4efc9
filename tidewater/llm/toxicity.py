"""Toxicity scores from two Kneser-Ney models that share their backoff.

One model describes toxic texts and one ordinary texts.  As Kneser-Ney asks, a
word's weight is the number of different words it follows, not how often it
occurs, so a text that is copied many times teaches no more than once.  A word
that a class has rarely or never seen falls back to its first letters, and from
there to counts over the whole corpus that both classes share, so that rare
words speak for neither class.

Log-likelihoods are compared per word in every passage of a few words, and the
most toxic passage decides: a single insult in a long text is found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEM = 4


def words_in(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return WORD.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios, toxic over ordinary, of known words and word beginnings."""

    words: dict[str, float]
    stems: dict[str, float]
    passage: int = 2
    threshold: float = 1.1
    steepness: float = 4.0

    def score(self, text: str | None) -> float:
        """0 to 1; over a half when some passage's ratio per word is over the threshold."""
        words, stems = self.words, self.stems
        ratios = [words[w] if w in words else stems.get(w[:STEM], 0.0) for w in words_in(text)]
        ratios += [0.0] * (self.passage - len(ratios))
        sums = ratios
        for step in range(1, self.passage):
            sums = [a + b for a, b in zip(sums, ratios[step:])]
        return 1.0 / (1.0 + math.exp(self.steepness * (self.threshold - max(sums) / self.passage)))


def labelled_sample(labels: DataFrame, per_class: int, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """Up to ``per_class`` ids of each label 0 and 1, picked by the hash of their id."""
    ids = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("toxic"))
    pick = lambda label: ids.where(F.col("toxic") == label).orderBy(F.xxhash64("__id"), "__id").limit(per_class)
    return pick(0).unionAll(pick(1))


def _followed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = words_in(text)
            pairs = list(set(zip(["", *words], words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(pairs), pa.int32()), pa.array([b for _, b in pairs], pa.string()),
                 pa.array([a for a, _ in pairs], pa.string())], ["toxic", "word", "before"])


def _corpus_counter(known: set[str]):
    """Counter of the texts of a partition that hold each known word or word beginning; "" counts all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = set(words_in(text))
                found[""] += len(words)
                found.update(words & known)
                found.update({w[:STEM] + "-" for w in words} & known)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                          pa.array(list(found.values()), pa.int64())], ["word", "n"])
    return count


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = 10_000, discount: float = 2.0,
                 backoff: float = 0.6) -> ToxicityModel:
    """Fit the two models on labelled rows, and their shared backoff on all of ``docs``.

    ``per_class`` bounds the labelled rows that are read for each class.  Rows
    without a label or an id teach nothing; when a class has no rows, every
    ratio is 0.  Words with at most ``discount`` different predecessors in
    either class are left to the backoff, so the model that reaches the driver
    is bounded by the sample, whatever the size of the corpus.
    """
    sample = F.broadcast(labelled_sample(labels, per_class, id_col, label_col))  # at most 2 * per_class ids
    texts = docs.join(sample, docs[id_col] == sample["__id"]).select(sample["toxic"], docs[text_col])
    counts = (texts.mapInArrow(_followed_words, "toxic int, word string, before string").distinct()
              .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")))
    levels = (counts.rollup(F.concat(F.substring("word", 1, STEM), F.lit("-")).alias("stem"), "word")
              .agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
              .where((F.col("t") > discount) | (F.col("o") > discount)).collect())
    total = next(((r.t, r.o) for r in levels if r.stem is None), (0, 0))
    if not all(total):
        return ToxicityModel({}, {})
    seen = {r.word or r.stem: (r.t, r.o) for r in levels if r.stem is not None}
    shared = (docs.select(text_col).mapInArrow(_corpus_counter(set(seen)), "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    corpus = {r.word: r.n for r in shared.collect()}

    def share(name: str, lower: tuple[float, float]) -> tuple[float, float]:
        return tuple((1 - backoff) * max(n - discount, 0) / all_ + backoff * low
                     for n, all_, low in zip(seen[name], total, lower))

    stems = {s: share(s, (corpus[s] / corpus[""],) * 2) for s in seen if s.endswith("-")}
    words = {}
    for word in seen:
        if not word.endswith("-"):
            stem = word[:STEM] + "-"
            toxic, ordinary = share(word, tuple(p * corpus[word] / corpus[stem] for p in stems[stem]))
            words[word] = math.log(toxic / ordinary)
    return ToxicityModel(words, {s[:-1]: math.log(toxic / ordinary) for s, (toxic, ordinary) in stems.items()})


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts score as texts without any known word."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(text) for text in batch], dtype="float64")

    return score(text)
