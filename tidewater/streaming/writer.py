"""Replay-safe micro-batch appends to shared partitioned tables.

A micro-batch that failed after writing and before Spark committed it is run
again with the same batch id and the same input.  Each batch is therefore
written under its own trailing ``load_id`` partition value (query id plus
batch id) with a dynamic partition overwrite: a replay replaces exactly what
its earlier attempt wrote, so nothing is lost or repeated.  Readers drop
``load_id`` (see :func:`read_loaded`); compaction later folds committed loads
together.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import TableDef
from tidewater.streaming.compaction_log import void_partitions
from tidewater.tables.ddl import create_if_not_exists, partition_columns, sql_string, table_columns
from tidewater.tables.rewrite import partition_filter, sized_layout

LOAD_COLUMN = "load_id"
COMPACTED_PREFIX = "compacted"


def loaded_table_def(table: TableDef) -> TableDef:
    """The stored definition of a stream target: the table plus a trailing load_id partition."""
    return table.with_columns([(LOAD_COLUMN, "string")], (LOAD_COLUMN,))


def ensure_loaded_table(spark: SparkSession, name: str, table: TableDef) -> bool:
    """Create the stream target if absent; an existing table is left alone.

    A replayed batch overwrites its own ``load_id`` partition.  In a table
    without that partition it would overwrite rows of others, so such a table
    is refused.
    """
    created = create_if_not_exists(spark, name, loaded_table_def(table))
    if LOAD_COLUMN not in partition_columns(spark, name):
        raise ValueError(f"{name} has no {LOAD_COLUMN} partition, so a replayed batch could erase its rows")
    return created


def read_loaded(spark: SparkSession, name: str, table: TableDef | None = None) -> DataFrame:
    """The rows of a stream target without its load bookkeeping column.

    With ``table`` the columns come in its declared order (Parquet tables
    keep partition columns last).
    """
    spark.catalog.refreshTable(name)
    rows = spark.table(name)
    void = void_partitions(spark, name)
    if void:
        rows = rows.where(~partition_filter(partition_columns(spark, name), void))
    rows = rows.drop(LOAD_COLUMN)
    return rows.select(*table.names) if table is not None else rows


def load_id(query_id: str, batch_id: int) -> str:
    return f"{query_id}_{batch_id:012d}"


def batch_of(load: str) -> tuple[str, int] | None:
    """(query id, batch id) of a stream load, or None for a compacted load."""
    if load is None or load.startswith(COMPACTED_PREFIX):
        return None
    query, _, batch = load.rpartition("_")
    return query, int(batch)


ATTEMPTS_SUFFIX = "_load_attempts"


def attempts_table(name: str) -> str:
    """The log of micro-batch loads attempted on a stream target."""
    return name + ATTEMPTS_SUFFIX


def ensure_attempts_table(spark: SparkSession, name: str) -> str:
    log = attempts_table(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (attempted_at timestamp, load_id string) "
              "USING parquet PARTITIONED BY (load_id)")
    return log


def first_attempt(spark: SparkSession, name: str, load: str) -> bool:
    """Record an attempt of ``load``; True if no attempt was recorded before.

    The log is partitioned by load, so the check is a catalog lookup of one
    partition however long the stream has run.  The record is written before
    any row of the load, so a load whose earlier attempt crashed at any point
    is always recognised as a replay.
    """
    log = ensure_attempts_table(spark, name)
    spec = f"PARTITION (load_id = {sql_string(load)})"
    if spark.sql(f"SHOW PARTITIONS {log} {spec}").limit(1).count() > 0:
        return False
    spark.sql(f"INSERT INTO {log} {spec} SELECT current_timestamp()")
    return True


def forget_attempt(spark: SparkSession, name: str, load: str) -> None:
    """Drop the record of a load that is committed and so never runs again."""
    spark.sql(f"ALTER TABLE {attempts_table(name)} DROP IF EXISTS PARTITION (load_id = {sql_string(load)})")


def _spread(batch: DataFrame) -> DataFrame:
    """Deal a batch's rows out evenly, over as many partitions as the cluster has cores at least.

    How many partitions it arrives in says little: a file's row group is read
    by one task, and the other parts of that file are empty.
    """
    try:
        return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions()))
    except Exception:
        return batch


class LoadWriter:
    """``foreachBatch`` function that appends each micro-batch replay-safely.

    ``targets`` maps each target table to the transform producing its rows
    from the (prepared) batch, so one micro-batch can feed a table and its
    reject table from a single parse; ``prepare`` runs once per batch and its
    result is cached while the targets are written.  A batch's rows are dealt
    out evenly before ``prepare``.  ``rows_per_file`` spreads each partition of a batch over
    enough writer tasks to keep files near that many rows (a hot hour is
    written in parallel, a late straggler by one task); ``None`` writes from
    the input tasks without a shuffle.  A batch's first attempt is a plain
    append; a replay replaces its own load partitions.  ``after_write`` is
    called with the batch id once all rows are stored, before Spark commits
    the batch.  ``before_write`` is called first, with the session, the target
    tables, the query's id and the batch id; all earlier batches are committed
    then.
    """

    def __init__(self, targets: dict[str, Callable[[DataFrame], DataFrame] | None],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 rows_per_file: int | None = 1_000_000,
                 after_write: Callable[[int], None] | None = None,
                 before_write: Callable[[SparkSession, list[str], str, int], None] | None = None):
        self.targets = dict(targets)
        self.prepare = prepare
        self.rows_per_file = rows_per_file
        self.after_write = after_write
        self.before_write = before_write
        self.query_id: str | None = None
        self._bound = threading.Event()

    def bind(self, query) -> None:
        """Tie the writer to its started query, whose id is stable across restarts."""
        self.query_id = str(query.id)
        self._bound.set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._bound.wait(timeout=300):
            raise RuntimeError("writer was not bound to its streaming query")
        spark = batch.sparkSession
        if self.before_write:
            self.before_write(spark, list(self.targets), self.query_id, batch_id)
        load = load_id(self.query_id, batch_id)
        fresh = {name: first_attempt(spark, name, load) for name in self.targets}
        if batch_id > 0:
            for name in self.targets:
                forget_attempt(spark, name, load_id(self.query_id, batch_id - 1))
        batch = _spread(batch)
        prepared = self.prepare(batch) if self.prepare else batch
        cache = self.rows_per_file is not None or len(self.targets) > 1
        if cache:
            prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, transform in self.targets.items():
                rows = transform(prepared) if transform else prepared
                rows = rows.withColumn(LOAD_COLUMN, F.lit(load))
                if self.rows_per_file:
                    rows = sized_layout(rows, partition_columns(spark, name), self.rows_per_file)
                rows.select(*table_columns(spark, name)).write.insertInto(name, overwrite=not fresh[name])
        finally:
            if cache:
                prepared.unpersist()
        if self.after_write:
            self.after_write(batch_id)


def trigger_options(interval: str | None = "1 minute", available_now: bool = False) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``.

    The default runs a micro-batch every minute until stopped;
    ``available_now`` processes everything available and stops (backfills).
    ``interval=None`` runs batches back to back.
    """
    if available_now:
        return {"availableNow": True}
    if interval:
        return {"processingTime": interval}
    return {}


def start_stream(rows: DataFrame, writer: Callable, checkpoint: str, trigger: dict,
                 query_name: str | None = None):
    """Start ``rows.writeStream.foreachBatch(writer)`` with a checkpoint and trigger."""
    stream = rows.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if trigger:
        stream = stream.trigger(**trigger)
    if query_name:
        stream = stream.queryName(query_name)
    query = stream.start()
    if hasattr(writer, "bind"):
        writer.bind(query)
    return query


def run_until_caught_up(query, available_now: bool) -> None:
    """Block until the query has processed all available input, then stop it."""
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
