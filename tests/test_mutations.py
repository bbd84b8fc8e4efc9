"""Merges, updates and deletes: the golden walkthrough, its statistics, SQL edge cases and a model."""

import uuid

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.plans.mutations import PARTS, name_plus_one
from tidewater.schemas import SAMPLE_TABLE
from tidewater.session import new_workspace
from tidewater.sources.relations import inline_rows
from tidewater.tables.audit import WriteLog, file_column_stats, file_listing, summarize_write
from tidewater.tables.ddl import create_table
from tidewater.tables.rewrite import (MAX_LITERAL_PARTITIONS, delete_from, merge_into, partition_filter,
                                      update_table)
from tidewater.tables.writes import insert_values, table_scan

SCHEMA = "id bigint, name string, dt string, hh string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _partitions(spark, table):
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def test_golden_walkthrough_and_its_statistics(spark):
    ws = new_workspace(spark, "golden")
    table = ws.table("sample")
    create_table(spark, table, SAMPLE_TABLE)
    log = WriteLog(spark, ws.table("log"))

    def logged(write):
        before = file_listing(spark, table).checkpoint(eager=True)
        result = write()
        spark.catalog.refreshTable(table)
        if result is not None:
            summary = summarize_write(result.before, result.after, PARTS)
            assert summary.collect()[0].asDict() == result.summary()
        else:
            summary = summarize_write(before, file_listing(spark, table), PARTS)
        log.record(table, summary, running_totals=result is not None)
        return summary

    first = logged(lambda: insert_values(spark, table, [(1, "First", "2021-11-28", "12")])).collect()[0]
    assert (first.operation, first.added_files, first.added_records, first.changed_partitions,
            first.total_files, first.total_records) == ("append", 1, 1, 1, 1, 1)
    logged(lambda: insert_values(spark, table, [(2, "Second", "2021-11-29", "12")]))
    assert _rows(table_scan(spark, table)) == [(1, "First", "2021-11-28", "12"), (2, "Second", "2021-11-29", "12")]

    logged(lambda: merge_into(spark, table, inline_rows(spark, [(3, "Third Merge", "2021-11-29", "11")], SCHEMA), "id"))
    logged(lambda: merge_into(spark, table, inline_rows(spark, [(2, "Second Update", "2021-12-29", "10")], SCHEMA),
                              "id"))
    assert "dt=2021-11-29/hh=12" not in _partitions(spark, table)
    assert _rows(table_scan(spark, table)) == [(1, "First", "2021-11-28", "12"),
                                               (2, "Second Update", "2021-12-29", "10"),
                                               (3, "Third Merge", "2021-11-29", "11")]

    logged(lambda: update_table(spark, table, {"name": name_plus_one()}, F.col("id") == 1))
    assert (1, None, "2021-11-28", "12") in _rows(table_scan(spark, table))

    doomed = file_column_stats(spark, table, ["id", "name"]).filter(
        F.col("file_path").contains("dt=2021-11-28")).collect()
    last = logged(lambda: delete_from(spark, table, F.col("id") == 1)).collect()[0]
    assert _rows(table_scan(spark, table)) == [(2, "Second Update", "2021-12-29", "10"),
                                               (3, "Third Merge", "2021-11-29", "11")]
    assert "dt=2021-11-28/hh=12" not in _partitions(spark, table)
    assert (last.operation, last.deleted_files, last.deleted_records, last.changed_partitions) == (
        "overwrite", 1, 1, 1)

    stats = {r.column_name: r for r in doomed}
    assert stats["id"].record_count == 1 and stats["id"].value_count == 1
    assert (stats["id"].lower, stats["id"].upper) == ("1", "1")
    assert stats["name"].null_count == 1 and stats["name"].lower is None and stats["name"].upper is None

    history = log.history(table).orderBy("sequence").collect()
    assert len(history) == 6 and history[-1].operation == "overwrite"
    assert [h.parent for h in history] == [None, 1, 2, 3, 4, 5]
    assert history[-1].total_records == 2 and history[-1].total_files == 2


def test_duplicate_targets_null_keys_and_untouched_files(spark):
    ws = new_workspace(spark, "duplicates")
    table = ws.table("sample")
    create_table(spark, table, SAMPLE_TABLE)
    insert_values(spark, table, [(1, "a", "d1", "01"), (1, "a2", "d1", "02"), (None, "n", "d3", None),
                                 (5, "keep", "d9", "09")])
    untouched = {r.file_path for r in file_listing(spark, table).filter(F.col("dt") == "d9").collect()}
    merge_into(spark, table, inline_rows(spark, [(1, "u", "d1", "01"), (None, "new", "d3", None)], SCHEMA), "id")
    assert _rows(table_scan(spark, table)) == sorted([
        (1, "u", "d1", "01"), (1, "u", "d1", "01"), (None, "n", "d3", None), (None, "new", "d3", None),
        (5, "keep", "d9", "09")], key=repr)
    assert {r.file_path for r in file_listing(spark, table).filter(F.col("dt") == "d9").collect()} == untouched
    delete_from(spark, table, F.col("hh") == "01")
    assert (None, "n", "d3", None) in _rows(table_scan(spark, table))


def _model_merge(target, source):
    counts = {}
    for s in source:
        if s[0] is not None:
            counts[s[0]] = counts.get(s[0], 0) + 1
    target_ids = {t[0] for t in target if t[0] is not None}
    if any(n > 1 and k in target_ids for k, n in counts.items()):
        return None
    by_id = {s[0]: s for s in source if s[0] is not None}
    out = [by_id.get(t[0], t) if t[0] is not None else t for t in target]
    out += [s for s in source if s[0] is None or s[0] not in target_ids]
    return sorted(out, key=repr)


row = st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from(["a", "b", " c", ""]),
                st.sampled_from(["d1", "d2", None]), st.sampled_from(["01", "1", None]))


def test_filter_of_as_many_partitions_as_are_written_out(spark):
    parts = [(f"d{i}", None if i % 9 == 0 else str(i)) for i in range(MAX_LITERAL_PARTITIONS)]
    rows = spark.createDataFrame([*parts[:20], ("d1", None), (None, "1")], "dt string, hh string")
    assert _rows(rows.filter(partition_filter(["dt", "hh"], parts))) == sorted(parts[:20], key=repr)


def test_workspace_names_are_unique(spark):
    assert new_workspace(spark, "x").database != new_workspace(spark, "x").database
    assert uuid.UUID(int=0)


def test_rewrite_with_many_touched_partitions_uses_a_join(spark, monkeypatch):
    import tidewater.tables.rewrite as rewrite
    monkeypatch.setattr(rewrite, "MAX_LITERAL_PARTITIONS", 0)
    ws = new_workspace(spark, "wide")
    table = ws.table("sample")
    create_table(spark, table, SAMPLE_TABLE)
    target = [(1, "a", "d1", "01"), (2, "b", "d2", None), (3, "c", "d3", "03"), (None, "z", None, None)]
    source = [(2, "B", "d9", "09"), (4, "new", "d2", None)]
    insert_values(spark, table, target)
    merge_into(spark, table, inline_rows(spark, source, SCHEMA), "id")
    assert _rows(table_scan(spark, table)) == _model_merge(target, source)
    assert "dt=d2/hh=__HIVE_DEFAULT_PARTITION__" in _partitions(spark, table)
