"""What a compaction has begun, so that one that breaks off neither loses nor repeats rows.

A compaction notes the partitions it replaces before it writes their rows again
as a new load, and notes the end of that write.  From that moment the old
partitions no longer count; until then the new load doesn't.  Readers leave out
whichever doesn't count, and the next compaction or batch removes it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewater.tables.ddl import partition_columns, sql_string
from tidewater.tables.rewrite import drop_partitions

LOG_SUFFIX = "_compactions"


def _pending(spark: SparkSession, name: str) -> dict[str, set[str]]:
    """Phases that each unfinished compaction has reached."""
    found: dict[str, set[str]] = {}
    if spark.catalog.tableExists(name + LOG_SUFFIX):
        for row in spark.sql(f"SHOW PARTITIONS {name + LOG_SUFFIX}").collect():
            load, phase = (part.split("=", 1)[1] for part in row[0].split("/"))
            found.setdefault(load, set()).add(phase)
    return found


def note_start(spark: SparkSession, name: str, load: str, replaced: list[tuple]) -> None:
    """Note that ``load`` is about to receive the rows of the partitions ``replaced``."""
    parts = ", ".join(f"`{column}` string" for column in partition_columns(spark, name))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name + LOG_SUFFIX} ({parts}, _load string, _phase string) "
              "USING parquet PARTITIONED BY (_load, _phase)")
    spark.createDataFrame(replaced, parts).coalesce(1).createOrReplaceTempView("_replaced_partitions")
    spark.sql(f"INSERT INTO {name + LOG_SUFFIX} PARTITION (_load = {sql_string(load)}, _phase = 'started') "
              "SELECT * FROM _replaced_partitions")


def note_written(spark: SparkSession, name: str, load: str) -> None:
    """Note that ``load`` is complete and takes the place of the partitions it replaces."""
    empty = ", ".join("NULL" for _ in partition_columns(spark, name))
    spark.sql(f"INSERT INTO {name + LOG_SUFFIX} PARTITION (_load = {sql_string(load)}, _phase = 'written') SELECT {empty}")


def void_partitions(spark: SparkSession, name: str) -> list[tuple]:
    """Partitions whose rows don't count because a compaction hasn't finished; nearly always none."""
    void = []
    for load, phases in _pending(spark, name).items():
        plan = spark.table(name + LOG_SUFFIX).where(f"_load = {sql_string(load)} AND _phase = 'started'").drop("_load", "_phase")
        replaced = [tuple(row) for row in plan.collect()]
        void += replaced if "written" in phases else sorted({row[:-1] + (load,) for row in replaced}, key=str)
    return void


def finish_compactions(spark: SparkSession, name: str) -> None:
    """Remove what no longer counts, then the notes about it; does nothing if no compaction is open."""
    pending = _pending(spark, name)
    if pending:
        drop_partitions(spark, name, partition_columns(spark, name), void_partitions(spark, name))
        spark.catalog.refreshTable(name)
        # Each partition by its full name, since some catalogs drop nothing when only a part of it is given.  The note
        # 'started' goes first: alone, it would make the new load void.
        notes = [(load, phase) for load, phases in pending.items() for phase in sorted(phases)]
        drop_partitions(spark, name + LOG_SUFFIX, ["_load", "_phase"], notes)
