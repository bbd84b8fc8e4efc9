"""Appending to tables: literal rows, query results, DataFrames by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.tables.ddl import partition_columns, sql_literal, table_columns
from tidewater.tables.rewrite import sized_layout

# Rows per data file when an append clusters rows by partition.
DEFAULT_ROWS_PER_FILE = 1_000_000


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A table's current rows, in no defined order (file listings refreshed first)."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def insert_values(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> None:
    """``INSERT INTO t VALUES (...)``: literal rows appended by column position."""
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    if values:
        spark.sql(f"INSERT INTO {name} VALUES {values}")


def insert_select(df: DataFrame, name: str) -> None:
    """``INSERT INTO t SELECT ...``: appended by position; aliases are ignored and
    integer types widen to the table's."""
    df.write.insertInto(name)


def batch_append(df: DataFrame, name: str, rows_per_file: int | None = DEFAULT_ROWS_PER_FILE) -> None:
    """Append a DataFrame matching columns by name, never by position.

    The columns are put in the table's order first, so a value can never land
    in another column of the same type.  Rows of a partitioned table are
    clustered by partition first (see :func:`sized_layout`), so each
    partition gets files of about ``rows_per_file`` rows instead of one small
    file per input task; ``None`` writes straight from the input tasks.
    """
    spark = df.sparkSession
    target = table_columns(spark, name)
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target if c.lower() not in by_lower]
    extra = [c for c in df.columns if c.lower() not in {t.lower() for t in target}]
    if missing or extra:
        raise ValueError(f"columns do not match {name}: missing {missing}, extra {extra}")
    rows = df.select(*[by_lower[c.lower()] for c in target])
    parts = partition_columns(spark, name)
    if parts and rows_per_file:
        rows = sized_layout(rows, parts, rows_per_file)
    rows.write.insertInto(name)


def fanout_write(df: DataFrame, name: str, rows_per_file: int | None = DEFAULT_ROWS_PER_FILE) -> None:
    """Append rows of many partitions, arriving in any order, each to its own partition.

    The rows need no sort by partition beforehand: they are hash-clustered by
    partition (hot partitions over several tasks), so each writer task keeps
    one open file per partition group it holds and a partition never gets one
    small file per input task.  ``rows_per_file=None`` writes straight from
    the input tasks.
    """
    batch_append(df, name, rows_per_file=rows_per_file)
