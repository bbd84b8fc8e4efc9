"""Physical plans: filters and projections reach the scan; rewrites read only touched partitions."""

from pyspark.sql import functions as F

from tidewater.plans.mutations import load_sample_table
from tidewater.plans.table_jobs import filter_equals
from tidewater.session import new_workspace
from tidewater.tables.rewrite import partition_filter, rows_in_partitions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(filter_equals(spark, small_dir, 1))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,1)]" in plan


def test_touched_partitions_prune_the_scan(spark, small_dir):
    ws = new_workspace(spark, "plan-test")
    table = load_sample_table(spark, small_dir, ws)
    some = [tuple(r) for r in spark.table(table).select("dt", "hh").distinct().limit(2).collect()]
    rows = rows_in_partitions(spark, table, some)
    plan = _plan(rows)
    assert "PartitionFilters" in plan and "PartitionFilters: []" not in plan
    all_files = spark.table(table).inputFiles()
    assert len(rows.inputFiles()) < len(all_files)
    assert rows.count() == spark.table(table).filter(partition_filter(["dt", "hh"], some)).count()


def test_projection_reads_only_needed_columns(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/line_source.parquet").select("LINE_ID").filter(F.col("LINE_ID") > 5)
    plan = _plan(df)
    assert "ReadSchema: struct<LINE_ID:bigint>" in plan
