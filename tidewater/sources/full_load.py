"""Full load: copy source tables to Parquet folders and announce the files.

Each source table matching a schema and a name pattern is written to
``<root>/<schema>/<TABLE>/`` as Parquet files whose names start with ``LOAD``,
with timestamps stored at millisecond precision (truncated).  Every written
file yields one ``{"filePath": ...}`` notice, the message the
file-notification ingest consumes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def like_pattern(pattern: str) -> re.Pattern:
    """A case-sensitive matcher for table names, in which ``%`` stands for any text and all else for itself."""
    return re.compile(".*".join(map(re.escape, pattern.split("%"))) + r"\Z", re.S)


class FrameSource:
    """Source tables given as DataFrames keyed by (schema, table)."""

    def __init__(self, tables: Mapping[tuple[str, str], DataFrame]):
        self.tables = dict(tables)

    def list_tables(self, schema: str) -> list[str]:
        return sorted(t for s, t in self.tables if s == schema)

    def read(self, schema: str, table: str) -> DataFrame:
        return self.tables[(schema, table)]


class CatalogSource:
    """Source tables of a Spark catalog database."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def list_tables(self, schema: str) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(schema))

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(f"{schema}.{table}")


class JdbcSource:
    """Source tables of a database reached over JDBC, read in parallel slices.

    ``partitioning`` maps a table to (column, lower, upper, slices) for
    Spark's partitioned JDBC read; other tables are read in one slice.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partitioning: Mapping[str, tuple[str, int, int, int]] | None = None):
        self.spark, self.url = spark, url
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})

    def list_tables(self, schema: str) -> list[str]:
        query = ("(SELECT TABLE_NAME FROM INFORMATION_SCHEMA.TABLES "
                 f"WHERE TABLE_SCHEMA = '{schema}') AS t")
        return sorted(r[0] for r in self.spark.read.jdbc(self.url, query, properties=self.properties).collect())

    def read(self, schema: str, table: str) -> DataFrame:
        name = f"{schema}.{table}"
        if table in self.partitioning:
            col, lo, hi, n = self.partitioning[table]
            return self.spark.read.jdbc(self.url, name, column=col, lowerBound=lo, upperBound=hi,
                                        numPartitions=n, properties=self.properties)
        return self.spark.read.jdbc(self.url, name, properties=self.properties)


def _millis(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_trunc("millisecond", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_load_files(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as ``LOAD*.parquet`` files; returns their paths (``file_path``).

    The folder must not exist yet, so the rows of an earlier load can neither
    be mixed with these nor be lost.
    """
    spark, setting = df.sparkSession, "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "TIMESTAMP_MILLIS")
    try:
        df.write.option("mapreduce.output.basename", "LOAD").parquet(folder)
    finally:
        spark.conf.set(setting, before)
    # Only the paths are read, not the contents.
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file_path"))


def full_load(spark: SparkSession, source, schema: str, root: str, pattern: str = "%",
              files_per_table: int | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Copy every ``schema`` table whose name matches ``pattern`` to ``<root>/<schema>/<TABLE>/``.

    Returns the copied rows per table (read back from the written files) and
    the notices, one ``{"filePath": path}`` JSON text per written file.  A
    repeated load needs another ``root``.
    """
    matcher = like_pattern(pattern)
    copied, written = {}, []
    for table in source.list_tables(schema):
        if not matcher.match(table):
            continue
        folder = f"{root.rstrip('/')}/{schema}/{table}"
        rows = _millis(source.read(schema, table))
        if files_per_table:
            rows = rows.repartition(files_per_table)
        written.append(write_load_files(rows, folder))
        copied[table] = spark.read.schema(rows.schema).parquet(folder)
    if written:
        listing = written[0]
        for w in written[1:]:
            listing = listing.unionByName(w)
    else:
        listing = spark.createDataFrame([], "file_path string")
    notices = listing.select(F.to_json(F.struct(F.col("file_path").alias("filePath"))).alias("data"))
    return copied, notices
