"""Compacting the committed loads of a stream target into files near a target size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.compaction_log import finish_compactions, note_start, note_written
from tidewater.streaming.writer import COMPACTED_PREFIX, LOAD_COLUMN, batch_of
from tidewater.tables.audit import file_listing
from tidewater.tables.ddl import partition_columns, table_columns, target_file_size
from tidewater.tables.rewrite import deal_to_files

DEFAULT_TARGET_BYTES = 536_870_912
MOST_PASSES = 3


def committed_loads(loads: list[str], committed: dict[str, int] | None) -> list[str]:
    """Loads whose micro-batch Spark has committed (compacted loads always count)."""
    out = []
    for load in loads:
        ident = batch_of(load)
        if ident is None:
            out.append(load)
        elif committed is not None and ident[0] in committed and ident[1] <= committed[ident[0]]:
            out.append(load)
    return out


def compact_loads(spark: SparkSession, name: str, target_bytes: int | None = None,
                  committed: dict[str, int] | None = None) -> DataFrame:
    """Rewrite each data partition's committed loads into files near ``target_bytes``.

    Only partitions with several files under half the target, or one over twice
    the target, are rewritten.

    Without ``target_bytes`` the table's target-size property is used, else
    512 MiB.

    ``committed`` maps a query id to its last committed batch id; loads of
    batches not yet committed are left alone, so a batch that may still be
    replayed keeps its own partition.  Rows are unchanged, also if the compaction
    breaks off: see :mod:`tidewater.streaming.compaction_log`.  Returns the file
    listing afterwards.
    """
    finish_compactions(spark, name)
    if target_bytes is None:
        target_bytes = target_file_size(spark, name, DEFAULT_TARGET_BYTES)
    # Rewritten files compress better or worse than the old ones, so a second look may find some still off target.
    for _ in range(MOST_PASSES):
        if not _compact_once(spark, name, target_bytes, committed):
            break
    return file_listing(spark, name)


def compact_every(batches: int, target_bytes: int | None = None):
    """A ``before_write`` step for stream writers: compacts their tables before every ``batches``-th micro-batch."""
    def upkeep(spark: SparkSession, tables: list[str], query_id: str, batch_id: int) -> None:
        for name in tables:
            if batch_id > 0 and batch_id % batches == 0:
                compact_loads(spark, name, target_bytes, {query_id: batch_id - 1})
            else:
                finish_compactions(spark, name)
    return upkeep


def _compact_once(spark: SparkSession, name: str, target_bytes: int, committed: dict[str, int] | None) -> bool:
    """Rewrite the partitions whose files are off target; False if there were none."""
    parts = partition_columns(spark, name)
    data_parts = [c for c in parts if c != LOAD_COLUMN]
    listing = file_listing(spark, name).cache()
    loads = [r[0] for r in listing.select(LOAD_COLUMN).distinct().collect()]
    eligible = committed_loads(loads, committed)
    scope = listing.filter(F.col(LOAD_COLUMN).isin(eligible))
    groups = (scope.groupBy(*data_parts)
              .agg(F.sum((F.col("bytes") < target_bytes / 2).cast("int")).alias("small"), F.max("bytes").alias("largest"),
                   F.greatest(F.lit(1), F.ceil(F.sum("bytes") / target_bytes)).alias("files")))
    needy = groups.filter((F.col("small") > 1) | (F.col("largest") > 2 * target_bytes))
    work = scope.join(needy, _null_safe(scope, needy, data_parts), "left_semi")
    touched_old = [tuple(r) for r in work.select(*parts).distinct().collect()]
    if touched_old:
        new_load = f"{COMPACTED_PREFIX}-{uuid.uuid4().hex[:12]}"
        note_start(spark, name, new_load, touched_old)
        # By a join: naming hundreds of partitions in a predicate would fill the planner's memory.  The list is
        # broadcast, so that every look at the rows finds them in the same tasks, as their dealing to files needs.
        table = spark.table(name).where(F.col(LOAD_COLUMN).isin(sorted({part[-1] for part in touched_old})))
        replaced = spark.createDataFrame(touched_old, ", ".join(f"`{c}` string" for c in parts))
        rows = deal_to_files(table.join(F.broadcast(replaced), _null_safe(table, replaced, parts), "left_semi"), data_parts, needy.select(*data_parts, "files"))
        rows.withColumn(LOAD_COLUMN, F.lit(new_load)).select(*table_columns(spark, name)).write.insertInto(name)
        note_written(spark, name, new_load)
        finish_compactions(spark, name)
    listing.unpersist()
    return bool(touched_old)


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
