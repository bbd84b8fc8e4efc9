"""File, partition and write statistics as ordinary DataFrames.

Statistics come from Spark's hidden ``_metadata`` column and aggregates over
the data, so they are exact and cost one distributed pass; they are not read
from any table-format metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.tables.ddl import partition_columns

BOUND_LENGTH = 16


def file_listing(spark: SparkSession, name: str, scope: Column | None = None) -> DataFrame:
    """One row per data file: file_path, partition values, records and bytes.

    Only row counts are read from the files (their footers), not the data.
    """
    parts = partition_columns(spark, name)
    table = spark.table(name)
    if scope is not None:
        table = table.filter(scope)
    return (table.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("bytes"), *parts)
            .groupBy("file_path", *parts).agg(F.count(F.lit(1)).alias("records"),
                                              F.max("bytes").alias("bytes")))


_SUMMARY = ["operation", "added_files", "deleted_files", "added_records", "deleted_records",
            "changed_partitions", "total_files", "total_records"]


def summarize_write(before: DataFrame, after: DataFrame, part_cols: list[str],
                    totals: DataFrame | None = None) -> DataFrame:
    """One row describing a write from file listings taken before and after it.

    Files are matched by path.  ``totals`` (``total_files``, ``total_records``)
    describes the whole table after the write; by default it is the sum of
    ``after``, which is right when ``after`` lists the whole table.
    """
    b = before.select("file_path", *part_cols, F.col("records").alias("b_records"), F.lit(1).alias("b"))
    a = after.select("file_path", *[F.col(c).alias(f"a_{c}") for c in part_cols],
                     F.col("records").alias("a_records"), F.lit(1).alias("a"))
    j = b.join(a, "file_path", "full_outer")
    added = F.col("b").isNull()
    deleted = F.col("a").isNull()
    part = F.struct(*[F.coalesce(F.col(c).cast("string"), F.col(f"a_{c}").cast("string"))
                      .alias(c) for c in part_cols]) if part_cols else F.lit("")
    null_marks = F.struct(*[(F.col(c).isNull() & F.col(f"a_{c}").isNull()).alias(c) for c in part_cols]) \
        if part_cols else F.lit("")
    summary = j.agg(
        F.sum(F.when(added, 1).otherwise(0)).cast("bigint").alias("added_files"),
        F.sum(F.when(deleted, 1).otherwise(0)).cast("bigint").alias("deleted_files"),
        F.coalesce(F.sum(F.when(added, F.col("a_records"))), F.lit(0)).cast("bigint").alias("added_records"),
        F.coalesce(F.sum(F.when(deleted, F.col("b_records"))), F.lit(0)).cast("bigint").alias("deleted_records"),
        F.count_distinct(F.when(added | deleted, F.struct(part, null_marks))).alias("changed_partitions"))
    if totals is None:
        totals = after.agg(F.count(F.lit(1)).alias("total_files"),
                           F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("total_records"))
    op = F.when(F.col("deleted_files") > 0, F.lit("overwrite")).otherwise(F.lit("append"))
    return summary.crossJoin(totals.select("total_files", "total_records")).select(
        op.alias("operation"), *_SUMMARY[1:])


def summarize_listings(before: list, after: list, part_cols: list[str]) -> dict:
    """The counters of :func:`summarize_write` from listings already on the driver.

    Totals describe the listed scope (the whole table when ``after`` lists it).
    """
    old = {r["file_path"]: r for r in before}
    new = {r["file_path"]: r for r in after}
    added = [r for p, r in new.items() if p not in old]
    deleted = [r for p, r in old.items() if p not in new]
    changed = {tuple(r[c] for c in part_cols) for r in added + deleted}
    return {"operation": "overwrite" if deleted else "append",
            "added_files": len(added), "deleted_files": len(deleted),
            "added_records": sum(r["records"] for r in added),
            "deleted_records": sum(r["records"] for r in deleted),
            "changed_partitions": len(changed),
            "total_files": len(new), "total_records": sum(r["records"] for r in new.values())}


class WriteLog:
    """An append-only audit log of write summaries, kept as a Parquet table.

    Each entry records the table, a sequence number in write order and the
    summary counters.  It is an audit trail: it cannot restore old rows.
    """

    SCHEMA = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("sequence", T.LongType()),
        T.StructField("operation", T.StringType()), T.StructField("added_files", T.LongType()),
        T.StructField("deleted_files", T.LongType()), T.StructField("added_records", T.LongType()),
        T.StructField("deleted_records", T.LongType()), T.StructField("changed_partitions", T.LongType()),
        T.StructField("total_files", T.LongType()), T.StructField("total_records", T.LongType())])

    def __init__(self, spark: SparkSession, log_table: str):
        self.spark = spark
        self.log_table = log_table
        self._last_entry: dict[str, dict] = {}
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.SCHEMA.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} ({cols}) USING parquet")

    def _last(self, table: str):
        if table in self._last_entry:
            return self._last_entry[table]
        self.spark.catalog.refreshTable(self.log_table)
        rows = (self.spark.table(self.log_table).filter(F.col("table_name") == table)
                .orderBy(F.col("sequence").desc()).limit(1).collect())
        return rows[0] if rows else None

    def record(self, table: str, summary: DataFrame | dict, running_totals: bool = True) -> int:
        """Append one summary row; totals carry on from the previous entry when asked.

        With ``running_totals`` the summary's own totals are ignored and the
        new totals are the previous ones plus added minus deleted, so a write
        only needs listings of the partitions it touched.  This log assumes it
        is the table's only writer while it is in use.
        """
        last = self._last(table)
        seq = (last["sequence"] + 1) if last else 1
        row = dict(summary) if isinstance(summary, dict) else summary.collect()[0].asDict()
        if running_totals and last is not None:
            row["total_files"] = last["total_files"] + row["added_files"] - row["deleted_files"]
            row["total_records"] = last["total_records"] + row["added_records"] - row["deleted_records"]
        entry = dict(row, table_name=table, sequence=seq)
        self.spark.createDataFrame([tuple(entry[f.name] for f in self.SCHEMA.fields)],
                                   self.SCHEMA).write.insertInto(self.log_table)
        self._last_entry[table] = entry
        return seq

    def history(self, table: str) -> DataFrame:
        """Writes in order with parent sequence, operation and totals."""
        self.spark.catalog.refreshTable(self.log_table)
        from pyspark.sql import Window
        w = Window.partitionBy("table_name").orderBy("sequence")
        return (self.spark.table(self.log_table).filter(F.col("table_name") == table)
                .select("sequence", F.lag("sequence").over(w).alias("parent"), "operation",
                        "total_records", "total_files"))


def _text_bound(value: Column) -> Column:
    return value.cast("string")


def truncate_lower(value: Column, length: int = BOUND_LENGTH) -> Column:
    """The first ``length`` code points of a lower bound."""
    return F.substring(value, 1, length)


def truncate_upper(value: Column, length: int = BOUND_LENGTH) -> Column:
    """An upper bound cut to ``length`` code points, rounded up.

    A value of at most ``length`` code points is kept.  Otherwise the prefix
    loses trailing code points that cannot be incremented (U+10FFFF) and its
    last code point is incremented; NULL when nothing is left.
    """
    prefix = F.regexp_replace(F.substring(value, 1, length), "\\x{10FFFF}+$", "")
    size = F.char_length(prefix)
    bumped = F.concat(F.substring(prefix, 1, size - 1), _next_code_point(F.substring(prefix, size, 1)))
    return (F.when(F.char_length(value) <= length, value)
            .when(size > 0, bumped))


def _next_code_point(ch: Column) -> Column:
    """The character after ``ch``, skipping the surrogate range."""
    cp = F.conv(F.hex(F.encode(ch, "UTF-32")), 16, 10).cast("bigint") + 1
    cp = F.when(cp == 0xD800, F.lit(0xE000)).otherwise(cp)
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def file_column_stats(spark: SparkSession, name: str, columns: list[str],
                      truncate: int | None = None, stored_bytes: bool = True) -> DataFrame:
    """Per (data file, column): record, value, null and NaN counts and bounds.

    Bounds are the least and greatest non-NULL values as text (numbers in
    decimal text, text by code point), NULL when all values are NULL; with
    ``truncate`` text bounds are cut to that many code points and the upper
    bound rounded up.  ``stored_bytes`` is the column's compressed size read
    from the file footers.
    """
    table = spark.table(name).select(F.col("_metadata.file_path").alias("file_path"), *columns)
    types = {f.name: f.dataType for f in spark.table(name).schema.fields}
    aggs = [F.count(F.lit(1)).alias("record_count")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__values"),
                 F.min(c).alias(f"{c}__lower"), F.max(c).alias(f"{c}__upper")]
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            aggs.append(F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"{c}__nan"))
    per_file = table.groupBy("file_path").agg(*aggs)
    stacked = []
    for c in columns:
        is_text = isinstance(types[c], T.StringType)
        lower = _text_bound(F.col(f"{c}__lower"))
        upper = _text_bound(F.col(f"{c}__upper"))
        if truncate is not None and is_text:
            lower, upper = truncate_lower(lower, truncate), truncate_upper(upper, truncate)
        nan = F.col(f"{c}__nan") if f"{c}__nan" in per_file.columns else F.lit(0)
        nulls = F.col("record_count") - F.col(f"{c}__values")
        stacked.append(per_file.select(
            "file_path", F.lit(c).alias("column_name"), "record_count",
            F.col("record_count").alias("value_count"), nulls.cast("bigint").alias("null_count"),
            nan.cast("bigint").alias("nan_count"), lower.alias("lower"), upper.alias("upper")))
    result = reduce(DataFrame.unionByName, stacked)
    if stored_bytes:
        result = result.join(column_chunk_sizes(per_file.select("file_path"), columns),
                             ["file_path", "column_name"], "left")
    else:
        result = result.withColumn("stored_bytes", F.lit(None).cast("bigint"))
    return result


_SIZES = T.StructType([T.StructField("file_path", T.StringType()),
                       T.StructField("column_name", T.StringType()),
                       T.StructField("stored_bytes", T.LongType())])


def column_chunk_sizes(files: DataFrame, columns: list[str]) -> DataFrame:
    """Compressed bytes per (file, column), read from Parquet footers on the executors."""
    wanted = list(columns)

    def read_footers(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        for batch in batches:
            out = []
            for path in batch["file_path"]:
                try:
                    filesystem, inner = pafs.FileSystem.from_uri(path)
                    with filesystem.open_input_file(inner) as fh:
                        meta = pq.ParquetFile(fh).metadata
                    sizes = {c: 0 for c in wanted}
                    for g in range(meta.num_row_groups):
                        rg = meta.row_group(g)
                        for k in range(rg.num_columns):
                            col = rg.column(k)
                            top = col.path_in_schema.split(".")[0]
                            if top in sizes:
                                sizes[top] += col.total_compressed_size
                    out += [(path, c, sizes[c]) for c in wanted]
                except (OSError, ValueError):
                    out += [(path, c, None) for c in wanted]
            yield pd.DataFrame(out, columns=["file_path", "column_name", "stored_bytes"])

    return files.mapInPandas(read_footers, _SIZES)


def partition_summary(spark: SparkSession, name: str) -> DataFrame:
    """Per partition column: bounds, whether NULL occurs, partitions, rows and files."""
    parts = partition_columns(spark, name)
    listing = file_listing(spark, name)
    totals = listing.agg(
        F.count_distinct(F.struct(*[F.struct(F.col(c), F.col(c).isNull()) for c in parts])).alias("partitions"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("file_count"))
    per_col = [listing.agg(F.lit(c).alias("column_name"), F.min(c).cast("string").alias("lower"),
                           F.max(c).cast("string").alias("upper"),
                           F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias("contains_null"),
                           F.lit(False).alias("contains_nan")) for c in parts]
    return reduce(DataFrame.unionByName, per_col).crossJoin(totals)
