"""Merges from sources that change, and files of an exact size, on made-up rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.schemas import SAMPLE_TABLE
from tidewater.session import new_workspace
from tidewater.tables.audit import file_listing
from tidewater.tables.ddl import create_table
from tidewater.tables.rewrite import deal_to_files, merge_into, rewrite_partitions
from tidewater.tables.writes import batch_append, table_scan


@pytest.fixture()
def sample(spark):
    name = new_workspace(spark, "rewrite_test").table("sample")
    create_table(spark, name, SAMPLE_TABLE)
    rows = spark.range(400).selectExpr("id", "concat('n', id) name", "concat('d', id % 5) dt", "concat('h', id % 4) hh")
    batch_append(rows, name)
    return name


def test_a_source_that_changes_between_reads_erases_nothing(spark, sample):
    random_place = [F.concat(F.lit("d"), F.floor(F.rand() * 5)).alias("dt"), F.concat(F.lit("h"), F.floor(F.rand() * 4)).alias("hh")]
    source = spark.range(398, 403).select("id", F.lit("new").alias("name"), *random_place)
    merge_into(spark, sample, source, "id")
    rows = table_scan(spark, sample).collect()
    assert sorted(row.id for row in rows) == list(range(403))
    assert sorted(row.id for row in rows if row.name == "new") == list(range(398, 403))


def test_rows_of_other_partitions_stop_a_rewrite(spark, sample):
    rows = spark.table(sample).where("dt IN ('d1', 'd2') AND hh = 'h1'")
    with pytest.raises(PySparkException, match="does not rewrite"):
        rewrite_partitions(spark, sample, rows, [("d1", "h1")])
    assert table_scan(spark, sample).count() == 400


@pytest.mark.parametrize("tasks", [1, 7])
def test_files_get_equal_shares_of_equal_rows(spark, tasks):
    name = new_workspace(spark, "sizes_test").table("sample")
    create_table(spark, name, SAMPLE_TABLE)
    rows = spark.range(0, 3000, 1, tasks).selectExpr(
        "1L id", "'same' name", "if(id % 3 = 0, null, 'd') dt", "if(id < 100, 'few', 'many') hh")
    files = spark.createDataFrame([(None, "few", 1), (None, "many", 13), ("d", "few", 2), ("d", "many", 1)], "dt string, hh string, files int")
    deal_to_files(rows, ["dt", "hh"], files).select("id", "name", "dt", "hh").write.insertInto(name)
    found = {}
    for row in file_listing(spark, name).collect():
        found.setdefault((row.dt, row.hh), []).append(row.records)
    assert {place: len(records) for place, records in found.items()} == {(a, b): n for a, b, n in map(tuple, files.collect())}
    assert all(max(records) - min(records) <= 1 for records in found.values())
    assert sum(map(sum, found.values())) == 3000
