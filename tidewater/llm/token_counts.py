"""Exact token counts of a corpus for every context limit, from one histogram.

Documents are counted by their encoded length.  Sums over the lengths up to and
beyond a limit then tell how many documents fit, how many tokens a cut at that
limit would keep, and which quantile the limit is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import encode, load_encoding


def token_length(text: Column, vocabulary: str) -> Column:
    """Number of ids of each whole text; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(vocabulary)
        for batch in texts:
            yield pd.Series([len(encode(encoding, text)) for text in batch], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many rows have each encoded length."""
    return (docs.select(token_length(F.col(text_col), vocabulary).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, what a context limit of that length means for the corpus.

    Adds ``docs_within`` (documents that fit), ``quantile`` (their share),
    ``tokens_within`` (tokens of those), ``tokens_kept`` (all tokens left when
    longer documents are cut at the limit) and ``tokens_total``.  Between two
    lengths, ``tokens_kept`` grows by the number of longer documents per token.

    The running sums take one task, over one row per length; a corpus of T
    tokens has fewer than sqrt(2 T) different lengths above 0.
    """
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    longer = F.coalesce(F.sum("n_docs").over(beyond), F.lit(0))
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.withColumns({
        "docs_within": F.sum("n_docs").over(up_to), "docs_longer": longer,
        "tokens_within": F.sum(tokens).over(up_to), "tokens_longer": F.coalesce(F.sum(tokens).over(beyond), F.lit(0))})
    return sums.select(
        "n_tokens", "n_docs", "docs_within", (F.col("docs_within") / (F.col("docs_within") + F.col("docs_longer"))).alias("quantile"),
        "tokens_within", (F.col("tokens_within") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
        (F.col("tokens_within") + F.col("tokens_longer")).alias("tokens_total"))
