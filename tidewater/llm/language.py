"""Language identification by ranked n-gram profiles.

The most frequent letter n-grams of a text, in order, are compared with the
ranked profile of every language: each n-gram costs the number of places
between its two ranks, or the full profile length when the language lacks it.
The language with the least total distance wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 3
CODE_BITS = 21  # a code point fits in 21 bits, so three of them fit in a long

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point whether it is a letter; built once per worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of 1 to 3 characters as packed code points, ascending, with their counts.

    Letters are lower-cased; every run of other characters is one gap, coded 0.
    A text without letters has no n-grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate(([0], np.where(_letter_table()[codes], codes, 0), [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << CODE_BITS | codes[1:]
    triples = pairs[:-1] << CODE_BITS | codes[2:]
    grams = np.concatenate((codes[codes != 0], pairs, triples))
    grams.sort()
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in n-gram order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found.setdefault(lang, []).append(ngram_counts(text))
        for lang, parts in found.items():
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      size: int = 300) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``docs``, most frequent first.

    Counts cover every row whose language is known.  Only the profiles, of at
    most ``size`` entries per language, reach the driver.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col))
    counts = (known.mapInArrow(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.collect():
        profiles.setdefault(row.lang, []).append((row.place, row.gram))
    return {lang: np.array([g for _, g in sorted(rows)], np.int64) for lang, rows in sorted(profiles.items())}


def language_of(text: Column, profiles: dict[str, np.ndarray], size: int = 300) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, the closeness of the profiles) for each whole text.

    A null text, a text without letters, or an empty ``profiles`` gives
    ``und`` with score 0.  Equal distances go to the first name in order.
    """
    names = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for column, grams in enumerate(profiles.values()):
        ranks[np.searchsorted(known, grams), column] = np.arange(len(grams))

    @F.pandas_udf("lang string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                grams = _ranked(*ngram_counts(text), size)
                if not len(grams) or not names:
                    out.append((UNDETERMINED, 0.0))
                    continue
                at = np.searchsorted(known, grams)
                at[at < len(known)] = np.where(known[at[at < len(known)]] == grams[at < len(known)],
                                               at[at < len(known)], len(known))
                there = ranks[at]
                off = np.where(there < 0, size, np.abs(there - np.arange(len(grams))[:, None])).sum(axis=0)
                best = int(off.argmin())
                out.append((names[best], 1.0 - float(off[best]) / (size * len(grams))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return identify(text)


def has_letters(text: Column) -> Column:
    """Whether each text has a letter; false for null."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                       size: int = 300) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (replaced where they exist) for every row."""
    found = docs.withColumn("__found", language_of(F.col(text_col), profiles, size))
    return (found.withColumn("lang_pred", F.col("__found.lang")).withColumn("score", F.col("__found.score"))
            .drop("__found"))
