"""Jobs on a partitioned sample table: merges, updates, deletes and their audit.

The table is ``(id bigint, name string, dt string, hh string)`` partitioned
by the opaque texts ``(dt, hh)``, loaded from the ``mutable_rows`` input, and
changed by ``row_upserts`` or the ``row_merges`` batches.  Every change is persisted by
rewriting only the partitions it touches.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.values import lenient_add, plain_double_text
from tidewater.operators.mutations import MergeCardinalityError
from tidewater.schemas import SAMPLE_TABLE
from tidewater.session import Workspace, input_table, materialize, new_workspace
from tidewater.tables.audit import WriteLog, file_listing, summarize_write
from tidewater.tables.ddl import create_table
from tidewater.tables.rewrite import RewriteResult, delete_from, merge_into, update_table
from tidewater.tables.writes import batch_append, table_scan

log = logging.getLogger(__name__)
PARTS = list(SAMPLE_TABLE.partition_by)


def load_sample_table(spark: SparkSession, data_dir: str, ws: Workspace, name: str = "sample") -> str:
    """Create the partitioned sample table and load ``mutable_rows`` into it."""
    table = ws.table(name)
    create_table(spark, table, SAMPLE_TABLE)
    batch_append(input_table(spark, data_dir, "mutable_rows"), table)
    return table


def merge_source(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """All rows of ``row_upserts``, or one merge batch of ``row_merges`` without its batch number."""
    if batch_no is None:
        return input_table(spark, data_dir, "row_upserts").select(*SAMPLE_TABLE.names)
    merges = input_table(spark, data_dir, "row_merges")
    return merges.filter(F.col("batch_no") == batch_no).select(*SAMPLE_TABLE.names)


def try_merge(spark: SparkSession, table: str, source: DataFrame) -> RewriteResult | None:
    """Merge on id; a multiple match fails the whole merge and leaves the table unchanged."""
    try:
        return merge_into(spark, table, source, "id")
    except MergeCardinalityError as err:
        log.warning("merge into %s failed and changed nothing: %s", table, err)
        return None


def _merged(spark: SparkSession, data_dir: str, job: str, batch_no: int | None) -> str:
    ws = new_workspace(spark, job)
    table = load_sample_table(spark, data_dir, ws)
    try_merge(spark, table, merge_source(spark, data_dir, batch_no))
    return table


def merge_upsert(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """The table's rows after merging ``row_upserts`` or a batch (unchanged if the merge fails)."""
    return table_scan(spark, _merged(spark, data_dir, "merge_upsert", batch_no))


def partition_rewrite(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """The table's rows after persisting the merge by rewriting the partitions it touches."""
    return table_scan(spark, _merged(spark, data_dir, "partition_rewrite", batch_no))


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per non-empty (dt, hh) partition with its row count."""
    return table_scan(spark, table).groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows"))


def merge_partition_move(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """Partitions and their row counts after a merge that moves matched rows."""
    return partition_rows(spark, _merged(spark, data_dir, "merge_partition_move", batch_no))


def update_literal(spark: SparkSession, data_dir: str, column: str = "name", value: str = "Updated",
                   predicate: Column | None = None) -> DataFrame:
    """``UPDATE t SET name = 'Updated' WHERE dt = '2026-03-01'``, persisted by partition."""
    ws = new_workspace(spark, "update_literal")
    table = load_sample_table(spark, data_dir, ws)
    pred = predicate if predicate is not None else F.col("dt") == "2026-03-01"
    update_table(spark, table, {column: F.lit(value)}, pred)
    return table_scan(spark, table)


def name_plus_one() -> Column:
    """``name + '1'`` with string + string read as numbers, written back as plain text."""
    return plain_double_text(lenient_add(F.col("name"), F.lit("1")))


def update_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UPDATE t SET name = name + '1' WHERE hh = '12'``, persisted by partition."""
    ws = new_workspace(spark, "update_expression")
    table = load_sample_table(spark, data_dir, ws)
    update_table(spark, table, {"name": name_plus_one()}, F.col("hh") == "12")
    return table_scan(spark, table)


def delete_where(spark: SparkSession, data_dir: str, predicate: Column | None = None) -> DataFrame:
    """``DELETE FROM t`` where ``id = 1``, then ``dt = '2026-03-01'`` (or one predicate); emptied partitions go."""
    ws = new_workspace(spark, "delete_where")
    table = load_sample_table(spark, data_dir, ws)
    for pred in [predicate] if predicate is not None else [F.col("id") == 1, F.col("dt") == "2026-03-01"]:
        delete_from(spark, table, pred)
    return table_scan(spark, table)


def _summary(result: RewriteResult | None) -> dict | None:
    return None if result is None else result.summary()


def run_mutation_sequence(spark: SparkSession, data_dir: str, ws: Workspace) -> tuple[str, WriteLog]:
    """Load, merge every batch in order, update, delete; log every successful write."""
    history = WriteLog(spark, ws.table("write_log"))
    table = ws.table("sample")
    create_table(spark, table, SAMPLE_TABLE)
    empty = materialize(file_listing(spark, table))
    batch_append(input_table(spark, data_dir, "mutable_rows"), table)
    spark.catalog.refreshTable(table)
    history.record(table, summarize_write(empty, file_listing(spark, table), PARTS), running_totals=False)
    batches = [r[0] for r in input_table(spark, data_dir, "row_merges").select("batch_no")
               .distinct().orderBy("batch_no").collect()]
    steps = [lambda b=b: try_merge(spark, table, merge_source(spark, data_dir, b)) for b in batches]
    steps.append(lambda: update_table(spark, table, {"name": name_plus_one()}, F.col("hh") == "12"))
    steps.append(lambda: delete_from(spark, table, F.col("dt") == "2026-03-01"))
    for step in steps:
        summary = _summary(step())
        if summary is not None:
            history.record(table, summary)
    return table, history


def mutation_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's rows after the whole merge, update and delete sequence."""
    ws = new_workspace(spark, "mutation_sequence")
    table, _ = run_mutation_sequence(spark, data_dir, ws)
    return table_scan(spark, table)


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log of the mutation sequence's writes."""
    ws = new_workspace(spark, "write_history")
    table, history = run_mutation_sequence(spark, data_dir, ws)
    return history.history(table)


def write_summary(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """Summary of one partition rewrite from whole-table listings before and after it."""
    ws = new_workspace(spark, "write_summary")
    table = load_sample_table(spark, data_dir, ws)
    before = materialize(file_listing(spark, table))
    try_merge(spark, table, merge_source(spark, data_dir, batch_no))
    spark.catalog.refreshTable(table)
    after = materialize(file_listing(spark, table))
    return summarize_write(before, after, PARTS)


_MERGED = """
WITH s AS (SELECT id, name, dt, hh FROM {source}),
bad AS (
  SELECT r.id FROM (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) r
  WHERE r.id IN (SELECT id FROM mutable_rows WHERE id IS NOT NULL)),
merged AS (
  SELECT t.id, t.name, t.dt, t.hh FROM mutable_rows t
  WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
  UNION ALL
  SELECT s.id, s.name, s.dt, s.hh FROM mutable_rows t JOIN s ON t.id = s.id
  UNION ALL
  SELECT s.id, s.name, s.dt, s.hh FROM s
  WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM mutable_rows WHERE id IS NOT NULL))
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT id, name, dt, hh FROM mutable_rows WHERE EXISTS (SELECT 1 FROM bad)
"""

# Reference SQL (DuckDB) for the sample table after merging row_upserts, or unchanged on a multiple match.
MERGE_UPSERT_SQL = _MERGED.format(source="row_upserts")

# Reference SQL (DuckDB) for the sample table after merging batch 1, or unchanged on a multiple match.
MERGE_BATCH1_SQL = _MERGED.format(source="row_merges WHERE batch_no = 1")

# Reference SQL (DuckDB) for the non-empty partitions and their rows after merging row_upserts.
MERGE_PARTITIONS_SQL = "SELECT dt, hh, COUNT(*) AS rows FROM (" + MERGE_UPSERT_SQL + ") GROUP BY dt, hh"

# Reference SQL (DuckDB) for UPDATE ... SET name = 'Updated' WHERE dt = '2026-03-01'.
UPDATE_LITERAL_SQL = """
SELECT id, CASE WHEN dt = '2026-03-01' THEN 'Updated' ELSE name END AS name, dt, hh FROM mutable_rows
"""

# Reference SQL (DuckDB) for UPDATE ... SET name = name + '1' WHERE hh = '12', as plain text.
UPDATE_EXPRESSION_SQL = r"""
WITH n AS (
  SELECT *, regexp_replace(name, '^\s+|\s+$', '', 'g') AS s FROM mutable_rows),
v AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(s AS DOUBLE) + 1.0 END AS x FROM n)
SELECT id,
       CASE WHEN hh = '12' THEN
         CASE WHEN x IS NULL THEN NULL
              WHEN x = trunc(x) AND abs(x) < 1e15 THEN CAST(CAST(x AS BIGINT) AS VARCHAR) || '.0'
              ELSE CAST(x AS VARCHAR) END
       ELSE name END AS name,
       dt, hh
FROM v
"""

# Reference SQL (DuckDB) for DELETE ... WHERE id = 1, then DELETE ... WHERE dt = '2026-03-01'.
DELETE_WHERE_SQL = """
SELECT id, name, dt, hh FROM mutable_rows
WHERE (id IS NULL OR id <> 1) AND (dt IS NULL OR dt <> '2026-03-01')
"""
