"""Quality rules: text statistics and a likelihood ratio of hashed n-grams.

A document is kept when it is long enough, does not repeat itself and reads
more like a trusted corpus than like the raw one.  The last test compares two
multinomial models over hashed n-grams: the mean log ratio of trusted to raw
probability over all n-grams of the document, against a fixed threshold.
Everything runs inside the JVM on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"

TEXT_STATISTICS_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
w AS (SELECT doc_id, text, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words,
             list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines FROM t),
win AS (SELECT doc_id, unnest(range(1, len(words) - 6)) AS i, words FROM w),
keyed AS (SELECT doc_id, i, array_to_string(words[i:i + 7], ' ') AS k FROM win),
dup AS (SELECT doc_id, i FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, k) AS c FROM keyed) WHERE c > 1),
rep AS (SELECT doc_id, count(DISTINCT p) AS n FROM (SELECT doc_id, unnest(range(i, i + 8)) AS p FROM dup) GROUP BY 1)
SELECT w.doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(rep.n, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(rep.n, 0) > 30 * len(words) AS base_failed
FROM w LEFT JOIN rep USING (doc_id)
"""


def words_of(text: Column) -> Column:
    """The words of ``text``: maximal runs without ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A column named inside a lambda may be replaced by its definition and then
    be computed again for every element; a lambda's own variable never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chained(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` further on; the last ``step`` elements drop out."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated_starts(windows: Column) -> Column:
    """Places, ascending, of those sorted (hash, place) pairs whose hash a neighbour shares."""
    def twin(pair, i):
        same = lambda j: F.coalesce(F.get(windows, j)["h"] == pair["h"], F.lit(False))
        return same(i - 1) | same(i + 1)
    return F.array_sort(F.transform(F.filter(windows, twin), lambda pair: pair["at"]))


def _covered(starts: Column) -> Column:
    """Number of words inside the windows that begin at ``starts``."""
    width = F.lit(WINDOW_WORDS)
    gaps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, width), width))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of every word."""
    def in_windows(windows):
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # Windows are sorted with their places only where some hash repeats.
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      bound(pairs, lambda p: bound(_repeated_starts(p), _covered))).otherwise(0)
    return bound(_chained(hashes, 1), lambda two: bound(_chained(two, 2), lambda four: bound(_chained(four, 4), in_windows)))


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus counts of words, word characters, symbols, repeated lines and repeated words.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice
    or more in the text; ``base_failed`` marks texts of under 20 words and those
    with over 30 % repeated words.  Null and empty texts have no words and fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHARACTER))
    words = bound(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("characters"),
        bound(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("again")))
    repeated_lines = bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    out = docs.withColumns({"__words": words, "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                            "n_dup_lines": repeated_lines})
    out = out.withColumns({"n_words": F.col("__words.n"), "word_chars": F.col("__words.characters"),
                           "n_repeat_words": F.col("__words.again")}).drop("__words")
    return out.withColumn("base_failed", (F.col("n_words") < 20)
                          | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Hash buckets of the tokens and of the neighbouring token pairs of each text; none for null.

    Tokens are runs of letters and digits, and runs of other visible characters.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    grams = bound(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.concat(h, _chained(h, 1)))
    return F.transform(grams, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def ngram_log_ratios(trusted: DataFrame, raw: DataFrame, text_col: str = "text", buckets: int = 1 << 16,
                     smoothing: float = 1.0) -> DataFrame:
    """``bucket`` and ``log_ratio``, the log of its trusted over its raw probability.

    Both models count every n-gram of every document; ``smoothing`` is added to
    each count.  There are at most ``buckets`` rows, whatever the input.
    """
    # The outer form spares the texts a second look for empty ones; their null bucket counts nothing.
    grams = lambda docs: docs.select(F.explode_outer(ngram_buckets(F.col(text_col), buckets)).alias("bucket"))
    counts = (grams(trusted).groupBy("bucket").agg(F.count("bucket").alias("t"), F.lit(0).alias("r"))
              .unionAll(grams(raw).groupBy("bucket").agg(F.lit(0), F.count("bucket")))
              .groupBy("bucket").agg(F.sum("t").alias("t"), F.sum("r").alias("r")))
    everything = Window.partitionBy(F.lit(0))  # over one row per bucket
    share = lambda n: (F.col(n) + smoothing) / (F.sum(n).over(everything) + smoothing * buckets)
    return counts.select("bucket", F.log(share("t") / share("r")).alias("log_ratio"))


def judge_quality(docs: DataFrame, log_ratios: DataFrame, text_col: str = "text", buckets: int = 1 << 16,
                  threshold: float = -0.5) -> DataFrame:
    """Every row of ``docs`` without its text, with its statistics, ``target_score`` and ``kept``.

    ``target_score`` is the mean log ratio over the n-grams of the whole text,
    and null without any.  A row is kept when it passes the base rules and
    scores at least ``threshold``.  Null texts are empty; repeated rows stay.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    rows = with_text_statistics(docs.drop("target_score", "kept"), text_col).withColumn("__row", F.monotonically_increasing_id())
    keys = [c for c in rows.columns if c != text_col]
    # Ratios are at most ``buckets`` rows.  Each text's sum is combined in the task that reads it.
    scored = (rows.select(*keys, F.explode_outer(ngram_buckets(F.col(text_col), buckets)).alias("__bucket"))
              .join(F.broadcast(log_ratios.toDF("__bucket", "__ratio")), "__bucket", "left")
              .groupBy(*keys).agg(F.avg(F.coalesce("__ratio", F.when(F.col("__bucket").isNotNull(), 0.0)))
                                  .alias("target_score")).drop("__row"))
    passes = F.coalesce(F.col("target_score") >= threshold, F.lit(False))
    return scored.withColumn("kept", ~F.col("base_failed") & passes)
