"""Persisting changes by rewriting only the partitions they touch.

A change names its touched partitions; their new rows are written with a
dynamic partition overwrite, which replaces exactly the partitions that
receive rows and leaves every other file alone.  A touched partition that
receives no rows keeps its old files under dynamic overwrite, so it is found
by comparing file listings taken before and after the write and is then
dropped from the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.mutations import (check_merge_cardinality, delete_rows, matching_rows, merge_upsert,
                                           update_rows)
from tidewater.session import materialize
from tidewater.tables.audit import file_listing, summarize_listings
from tidewater.tables.ddl import dynamic_overwrite_in_force, partition_columns, sql_literal, table_columns

# Above this many touched partitions the rewrite reads the table through a
# semi join instead of a literal partition predicate.
MAX_LITERAL_PARTITIONS = 2000
# Largest per-partition file plan that is broadcast to the writer tasks.
MAX_BROADCAST_PARTITIONS = 200_000
# Largest per-partition row count that is collected to plan a write.
MAX_COLLECTED_PARTITIONS = 20_000


@dataclass
class RewriteResult:
    """What a partition rewrite did: touched and emptied partitions, file listings before and after."""

    touched: list[tuple]
    emptied: list[tuple]
    before: DataFrame
    after: DataFrame
    parts: list[str]
    before_rows: list
    after_rows: list

    def summary(self) -> dict:
        """Counters of the write, computed from the two file listings (metadata only)."""
        return summarize_listings(self.before_rows, self.after_rows, self.parts)


def partition_filter(part_cols: list[str], values: list[tuple]) -> Column:
    """True for rows in one of the given partitions (NULL matches NULL)."""
    if not values:
        return F.lit(False)
    lasts: dict[tuple, list] = {}
    for vals in values:
        lasts.setdefault(tuple(vals[:-1]), []).append(vals[-1])
    terms = []
    for firsts, ends in lasts.items():
        some = [f"`{c}` <=> {sql_literal(v)}" for c, v in zip(part_cols, firsts)]
        known = ", ".join(sql_literal(v) for v in ends if v is not None)
        last = [f"`{part_cols[-1]}` IN ({known})"] * bool(known) + [f"`{part_cols[-1]}` IS NULL"] * (None in ends)
        terms.append("(" + " AND ".join([*some, f"({' OR '.join(last)})"]) + ")")
    while len(terms) > 1:  # joined in pairs: a chain of thousands would overflow the planner's stack
        terms = [f"({' OR '.join(terms[i:i + 2])})" for i in range(0, len(terms), 2)]
    return F.expr(terms[0])


def restrict_to_partitions(spark: SparkSession, df: DataFrame, parts: list[str], touched: list[tuple]) -> DataFrame:
    """Rows of ``df`` in the touched partitions.

    Up to ``MAX_LITERAL_PARTITIONS`` partitions become a literal predicate
    that the scan prunes by; a longer list is broadcast (its length is known)
    and semi-joined on the partition columns.
    """
    if len(touched) <= MAX_LITERAL_PARTITIONS:
        return df.filter(partition_filter(parts, touched))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = spark.createDataFrame(touched, ", ".join(f"`{c}` {types[c]}" for c in parts))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(wanted[c]) for c in parts])
    return df.join(F.broadcast(wanted), cond, "left_semi")


def rows_in_partitions(spark: SparkSession, name: str, touched: list[tuple]) -> DataFrame:
    """The table's rows in the touched partitions, pruned at the scan."""
    return restrict_to_partitions(spark, spark.table(name), partition_columns(spark, name), touched)


def drop_partitions(spark: SparkSession, name: str, parts: list[str], values: list[tuple]) -> None:
    for i in range(0, len(values), 100):
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"`{c}` = {sql_literal(v)}" for c, v in zip(parts, vals)) + ")"
            for vals in values[i:i + 100])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def _listing_rows(spark: SparkSession, name: str, parts: list[str], touched: list[tuple]) -> list:
    # File metadata of the touched partitions only (one row per data file), not table rows.
    files = spark.table(name).select(F.col("_metadata.file_path").alias("file_path"),
                                     F.col("_metadata.file_size").alias("bytes"), *parts)
    files = restrict_to_partitions(spark, files, parts, touched)
    return (files.groupBy("file_path", *parts)
            .agg(F.count(F.lit(1)).alias("records"), F.max("bytes").alias("bytes"))
            .select("file_path", *parts, "records", "bytes").collect())


def rewrite_partitions(spark: SparkSession, name: str, new_rows: DataFrame, touched: list[tuple],
                       rows_per_file: int | None = 1_000_000, before: list | None = None) -> RewriteResult:
    """Replace the touched partitions of ``name`` with ``new_rows``.

    ``new_rows`` must hold the complete new contents of the touched
    partitions and nothing else.  Untouched partitions keep their files byte
    for byte; touched partitions left without rows are removed.  Rows are
    clustered by partition before the write, with files sized from the
    partitions' current row counts (``rows_per_file`` per file; pass ``None``
    when ``new_rows`` is already laid out).  Refuses to run unless the table
    is overwritten by partition.  ``before`` may carry the touched
    partitions' file listing when the caller already has it.
    """
    if not dynamic_overwrite_in_force(spark, name):
        raise RuntimeError(f"{name} is not set to overwrite by partition; refusing to rewrite it")
    parts = partition_columns(spark, name)
    if not parts:
        raise ValueError(f"{name} has no partition columns")
    touched = [tuple(t) for t in touched]
    spark.catalog.refreshTable(name)
    listing_schema = file_listing(spark, name).schema
    if before is None:
        before = _listing_rows(spark, name, parts, touched)
    rows = new_rows.select(*table_columns(spark, name))
    if rows_per_file:
        sizes: dict[tuple, int] = {t: 0 for t in touched}
        for r in before:
            key = tuple(r[c] for c in parts)
            sizes[key] = sizes.get(key, 0) + r["records"]
        rows = sized_layout(rows, parts, rows_per_file, counts=[k + (max(v, 1),) for k, v in sizes.items()], only=True)
    rows.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    after = _listing_rows(spark, name, parts, touched)
    old_files = {r["file_path"] for r in before}
    rewritten = {tuple(r[c] for c in parts) for r in after if r["file_path"] not in old_files}
    emptied = sorted({tuple(r[c] for c in parts) for r in before} - rewritten, key=repr)
    if emptied:
        drop_partitions(spark, name, parts, emptied)
        spark.catalog.refreshTable(name)
        after = [r for r in after if tuple(r[c] for c in parts) not in set(emptied)]
    return RewriteResult(touched=touched, emptied=emptied,
                         before=spark.createDataFrame(before, listing_schema),
                         after=spark.createDataFrame(after, listing_schema),
                         parts=parts, before_rows=before, after_rows=after)


def _distinct_partitions(df: DataFrame, parts: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*parts).distinct().collect()]


def merge_into(spark: SparkSession, name: str, source: DataFrame, key: str) -> RewriteResult:
    """``MERGE INTO name USING source ON key`` persisted by partition rewrite.

    Touched partitions are those of target rows whose key occurs in the
    source, plus those the source rows name; a matched row whose partition
    values change leaves its old partition.  A multiple match raises before
    anything is written.
    """
    parts = partition_columns(spark, name)
    target = spark.table(name)
    # Computed once: a source that would come out differently later can't reach partitions that aren't replaced.
    source = materialize(source.select(*target.columns))
    check_merge_cardinality(target, source, key)
    matched = target.join(source.select(key), key, "left_semi")
    touched = _distinct_partitions(matched.select(*parts).unionByName(source.select(*parts)), parts)
    current = rows_in_partitions(spark, name, touched)
    return rewrite_partitions(spark, name, merge_upsert(current, source, key, check=False), touched)


def update_table(spark: SparkSession, name: str, assignments: dict[str, Column], predicate: Column) -> RewriteResult:
    """``UPDATE name SET ... WHERE predicate`` persisted by rewriting partitions with matches.

    The predicate filters the table directly, so partition predicates prune
    the scan and data predicates reach the Parquet reader; only the matching
    rows' partition values are collected.
    """
    parts = partition_columns(spark, name)
    matching = matching_rows(spark.table(name), predicate)
    scope = matching.select(*parts)
    if set(assignments) & set(parts):
        # Rows whose partition values change also touch their new partitions.
        scope = scope.unionByName(update_rows(matching, assignments, F.lit(True)).select(*parts))
    touched = sorted(set(_distinct_partitions(scope, parts)), key=repr)
    if not touched:
        return None
    current = rows_in_partitions(spark, name, touched)
    return rewrite_partitions(spark, name, update_rows(current, assignments, predicate), touched)


def delete_from(spark: SparkSession, name: str, predicate: Column) -> RewriteResult:
    """``DELETE FROM name WHERE predicate``; partitions left empty are dropped.

    As for updates, the predicate prunes and is pushed to the scan that finds
    the touched partitions.
    """
    parts = partition_columns(spark, name)
    touched = sorted(set(_distinct_partitions(matching_rows(spark.table(name), predicate), parts)), key=repr)
    if not touched:
        return None
    current = rows_in_partitions(spark, name, touched)
    return rewrite_partitions(spark, name, delete_rows(current, predicate), touched)


def sized_layout(df: DataFrame, part_cols: list[str], rows_per_file: int,
                 counts: DataFrame | list[tuple] | None = None, max_tasks: int | None = None,
                 only: bool = False) -> DataFrame:
    """Spread each partition's rows over ``ceil(rows / rows_per_file)`` writer groups.

    ``counts`` (partition columns plus ``rows``) may be given when known;
    otherwise it is computed, partially aggregated, from ``df``.  Rows of a
    partition are split by a hash of their values, so a hot partition is
    written by many tasks in parallel and a small one by one task; groups are
    hashed onto at most ``max_tasks`` writer tasks (the shuffle width by
    default), each writing one file per group it holds.  With ``only``, a row
    of a partition that ``counts`` doesn't name stops the write: overwriting its
    partition would erase rows.
    """
    rows_per_file = max(1, int(rows_per_file))
    spark = df.sparkSession
    if not isinstance(counts, list):
        if counts is None:
            counts = df.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("rows"))
        # One row per partition: collected while there are few, so that the rows are counted only once.
        few = counts.select(*part_cols, "rows").limit(MAX_COLLECTED_PARTITIONS + 1).collect()
        counts = [tuple(row) for row in few] if len(few) <= MAX_COLLECTED_PARTITIONS else counts
    if isinstance(counts, list):
        # Counts already on the driver (one row per partition): the plan is built from them directly.
        plan = [tuple(c[:-1]) + (max(1, math.ceil(c[-1] / rows_per_file)),) for c in counts]
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        ddl = ", ".join([f"`{c}` {types[c]}" for c in part_cols] + ["_files int"])
        spread = spark.createDataFrame(plan, ddl)
        total, n_parts = sum(p[-1] for p in plan) or 1, len(plan)
    else:
        spread = counts.select(*part_cols, F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_file))
                               .cast("int").alias("_files"))
        stats = spread.agg(F.sum("_files").alias("files"), F.count(F.lit(1)).alias("parts")).collect()[0]
        total, n_parts = stats["files"] or 1, stats["parts"] or 0
    # One row per partition: broadcast only while that list is provably small.
    side = F.broadcast(spread) if n_parts <= MAX_BROADCAST_PARTITIONS else spread
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(spread[c]) for c in part_cols])
    joined = df.join(side, cond, "left").drop(*[spread[c] for c in part_cols])
    unknown = F.raise_error(F.lit("a row belongs to a partition that this change does not rewrite")).cast("int") if only else F.lit(1)
    salted = joined.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.coalesce(F.col("_files"), unknown)))
    if max_tasks is None:
        max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tasks = int(min(max_tasks, max(1, total)))
    return salted.repartition(tasks, *part_cols, "_salt").drop("_files", "_salt")


def deal_to_files(df: DataFrame, part_cols: list[str], files: DataFrame) -> DataFrame:
    """Lay out a table's rows so that each partition is written as its number of equally large files.

    ``files`` has the partition columns and ``files``.  A row's place in its
    partition is its place within the task that reads it, plus the rows that
    earlier tasks read of the same partition, so equal rows are dealt out like any
    others.  Two files of one partition never share a writer task.
    Where every partition is one file, its rows only have to meet.
    """
    spark = df.sparkSession
    most = int(files.agg(F.max("files")).first()[0] or 1)
    tasks = max(most, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    if most == 1:
        return df.repartition(tasks, *part_cols)
    numbered = df.sortWithinPartitions(*part_cols).withColumn("_at", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_task", F.shiftright("_at", 33))
    # Names of their own on the side of the plan, since it comes from the same rows.
    keys = [f"_part{number}" for number, _ in enumerate(part_cols)]
    same = lambda names, others: reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(names, others)])
    runs = (numbered.groupBy(*[F.col(c).alias(key) for c, key in zip(part_cols, keys)], F.col("_task").alias("_reader"))
            .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    partition = Window.partitionBy(*keys)
    earlier = F.sum("_rows").over(partition.orderBy("_reader")) - F.col("_rows")
    runs = runs.select(*keys, "_reader", (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(partition).alias("_total"))
    wanted = files.select(*[F.col(c).alias(f"{key}_") for c, key in zip(part_cols, keys)], "files")
    plan = runs.join(wanted, same(keys, [f"{key}_" for key in keys]), "left")
    joined = numbered.join(plan, same([*part_cols, "_task"], [*keys, "_reader"]), "left")
    number = F.floor((F.col("_at") + F.col("_shift")) * F.col("files") / F.col("_total"))
    writer = F.pmod(F.xxhash64(*part_cols) + F.coalesce(number, F.lit(0)), F.lit(tasks)).cast("int")
    return joined.repartitionById(tasks, writer).select(*df.columns)
