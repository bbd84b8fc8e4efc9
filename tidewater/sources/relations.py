"""Generated and literal relations used as insert or merge sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.tables.ddl import sql_literal


def range_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Ids ``start <= id < end`` as a bigint column ``id``."""
    if end < start:
        raise ValueError("end must be >= start")
    return spark.range(start, end)


def inline_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A relation of literal rows, written out as SQL ``VALUES``.

    ``schema`` is a DDL string such as ``"id bigint, name string"``; literals
    are cast to it, so integer literals widen and text keeps its spelling.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)]
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema)
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    aliases = ", ".join(f"col{i + 1}" for i in range(len(fields)))
    casts = ", ".join(f"CAST(col{i + 1} AS {t}) AS `{n}`" for i, (n, t) in enumerate(fields))
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS v({aliases})")
