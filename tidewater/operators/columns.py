"""Projections, filters and limits."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, struct_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    return df.select(*keep, f"{struct_col}.*")


def unwrap_envelope(df: DataFrame, parsed_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep the row image ``parsed.data`` of a change event; the metadata is dropped."""
    return df.select(*keep, f"{parsed_col}.data.*")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; types, values and order are kept."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*names)


def project_columns(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select, alias and derive columns in one projection, in the given order."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not NULL (an empty string is kept)."""
    return df.filter(F.col(column).isNotNull())


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Point lookup: rows whose ``column`` equals ``value``; NULL never matches."""
    return df.filter(F.col(column) == F.lit(value))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` arbitrary rows."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return df.limit(n)


def preview(df: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """Print the schema (and, if asked, the rows) and return ``n`` sample rows."""
    sample = limit_rows(df, n)
    df.printSchema()
    if show:
        sample.show(n, truncate=False)
    return sample


def select_where(df: DataFrame, keep: list[str] | tuple[str, ...], value: Column, alias: str,
                 predicate) -> DataFrame:
    """``keep`` columns and the computed ``value`` of the rows where ``predicate(value)`` holds.

    A plain filter on a derived column is pushed below the projection that
    derives it, so an expensive value (a JSON parse) would be computed twice
    per row.  Here the test sits inside the same expression (a one-element
    array filtered, then exploded), so the value is computed once per row.
    """
    return df.select(*keep, F.explode(F.filter(F.array(value), predicate)).alias(alias))
