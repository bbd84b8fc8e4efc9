"""Stream ingest on small made-up captures: late events, restarts, crashes and file replays."""

import calendar
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.operators.trades import trade_rows
from tidewater.plans.trades import start_trade_ingest
from tidewater.session import new_workspace
from tidewater.sources.files import PathMap
from tidewater.sources.streams import kinesis_source
from tidewater.streaming.writer import read_loaded, run_until_caught_up, trigger_options

CAPTURE = "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, data binary"


def _trade(seq, trade_id, epoch, symbol="ABC"):
    # Made-up trade messages; the timestamps are chosen to test partition routing.
    body = {"tradeId": trade_id, "symbol": symbol, "quantity": "10", "price": "2.5", "timestamp": epoch}
    return (seq, "shard-0", symbol, None, json.dumps(body).encode())


def _append(spark, rows, folder):
    spark.createDataFrame(rows, CAPTURE).withColumn("arrival_ts", F.current_timestamp()) \
        .coalesce(1).write.mode("append").parquet(folder)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_events_restart_and_crash(spark):
    ws = new_workspace(spark, "ingest-test")
    landing, table = ws.path("capture"), ws.table("trades")
    checkpoint = ws.checkpoint("ingest-test", table)
    jan5 = calendar.timegm((2026, 1, 5, 3, 0, 0))
    feb5 = calendar.timegm((2026, 2, 5, 3, 0, 0))
    late = 1771000000 - 9 * 86400
    slices = [
        [_trade(1, "1", jan5), _trade(2, "2", feb5), _trade(3, "3", "2026-02-20T00:00:00Z"),
         (4, "s", "k", None, b'{"tradeId": "4"'), (5, "s", "k", None, None)],
        [_trade(6, "6", late), _trade(7, "7", 1771000000.5), _trade(8, None, 1771000000)],
        [_trade(9, "9", 1771000000), _trade(10, "9", 1771000000)],
    ]
    crashed = []

    def crash_on_second_slice(batch_id):
        if len(done) == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated crash after the write")

    done = []
    for rows in slices:
        _append(spark, rows, landing)
        for _ in range(2):
            stream = kinesis_source(spark, "t", "us-east-1", "TRIM_HORIZON", capture=landing)
            query = start_trade_ingest(spark, stream, table, checkpoint, after_write=crash_on_second_slice,
                                       trigger=trigger_options(available_now=True))
            try:
                run_until_caught_up(query, True)
                break
            except Exception:
                assert len(crashed) == 1
        done.append(1)
    assert crashed
    got = read_loaded(spark, table)
    expected = trade_rows(spark.read.parquet(landing))
    assert _multiset(got) == _multiset(expected)
    rows = {r.tradeid: r for r in got.collect()}
    assert (rows["1"].day, rows["1"].hour) == ("5", "3") == (rows["2"].day, rows["2"].hour)
    assert rows["3"].record_key == "3#2026-02-20T00:00:00Z" and rows["3"].day is None
    assert rows["7"].record_key == "7#1771000000.5" and rows["7"].trade_datetime is None
    assert got.filter(F.col("tradeid") == "9").count() == 2
    assert "8" not in rows and "4" not in rows


def _write_change_file(path, rows):
    # Made-up change rows for one announced file.
    table = pa.table({
        "Op": [r[0] for r in rows], "CHANGE_TS": pa.array([r[1] for r in rows], pa.timestamp("ms", tz="UTC")),
        "LINE_ID": pa.array([r[2] for r in rows], pa.int64()), "LINE_NUMBER": pa.array([1] * len(rows), pa.int32()),
        "ORDER_ID": pa.array([10] * len(rows), pa.int64()), "PRODUCT_ID": pa.array([3] * len(rows), pa.int32()),
        "QUANTITY": pa.array([5] * len(rows), pa.int32()),
        "UNIT_PRICE": pa.array([r[3] for r in rows], pa.decimal128(12, 2)),
        "DISCOUNT": pa.array([r[3] for r in rows], pa.decimal128(12, 2)),
        "SUPPLY_COST": pa.array([r[3] for r in rows], pa.decimal128(12, 2)),
        "TAX": pa.array([r[3] for r in rows], pa.decimal128(12, 2)),
        "ORDER_DATE": pa.array([r[4] for r in rows], pa.timestamp("ms", tz="UTC")),
    })
    pq.write_table(table, path)


def test_compaction_folds_only_committed_loads(spark):
    from tidewater.streaming.compaction import compact_loads
    from tidewater.streaming.writer import LOAD_COLUMN
    ws = new_workspace(spark, "compact-test")
    landing, table = ws.path("capture"), ws.table("trades")
    checkpoint = ws.checkpoint("compact-test", table)
    hour = calendar.timegm((2026, 3, 1, 10, 0, 0))
    rows = [_trade(i, str(i), hour + (i % 2) * 3600, "S%d" % (i % 7)) for i in range(3000)]
    for part in (rows[:1500], rows[1500:]):
        _append(spark, part, landing)
        stream = kinesis_source(spark, "t", "us-east-1", "TRIM_HORIZON", capture=landing)
        query = start_trade_ingest(spark, stream, table, checkpoint, rows_per_file=None,
                                   trigger=trigger_options(available_now=True))
        run_until_caught_up(query, True)
    before = _multiset(read_loaded(spark, table))
    loads = {r[0] for r in spark.table(table).select(LOAD_COLUMN).distinct().collect()}
    assert len(loads) == 2
    untouched = compact_loads(spark, table, target_bytes=20_000, committed={})
    assert {r[0] for r in spark.table(table).select(LOAD_COLUMN).distinct().collect()} == loads
    assert untouched.count() >= 4
    query_id = str(query.id)
    listing = compact_loads(spark, table, target_bytes=20_000, committed={query_id: 10**9}).collect()
    assert _multiset(read_loaded(spark, table)) == before
    remaining = {r[0] for r in spark.table(table).select(LOAD_COLUMN).distinct().collect()}
    assert len(remaining) == 1 and next(iter(remaining)).startswith("compacted")
    per_partition = {}
    for r in listing:
        per_partition.setdefault((r.day, r.hour), []).append(r)
    assert sum(r.records for files in per_partition.values() for r in files) == 3000
    for files in per_partition.values():
        sizes = [r.bytes for r in files]
        assert len(files) > 1 and max(sizes) <= 40_000 and sum(size < 10_000 for size in sizes) <= 1
    again = compact_loads(spark, table, target_bytes=20_000, committed={query_id: 10**9}).collect()
    assert {r.file_path for r in again} == {r.file_path for r in listing}  # nothing left to rewrite


@pytest.mark.parametrize("step", ["note_written", "finish_compactions"])
def test_backlog_in_limited_batches_survives_a_broken_compaction(spark, monkeypatch, step):
    """Made-up trades in six files; the first compaction breaks off, once before and once after its write counts."""
    from tidewater.plans.trades import maintained_trade_ingest
    from tidewater.streaming import compaction
    from tidewater.streaming.writer import attempts_table
    ws = new_workspace(spark, "upkeep-test")
    landing, table = ws.path("capture"), ws.table("trades")
    hour = calendar.timegm((2026, 3, 1, 10, 0, 0))
    for part in range(6):
        _append(spark, [_trade(i, str(i), hour + (i % 2) * 3600, "S") for i in range(part * 10, part * 10 + 10)], landing)
    real, calls = getattr(compaction, step), []

    def break_off(*args):
        calls.append(args)
        if spark.catalog.tableExists(table + "_compactions") and not broken:
            broken.append(step)
            raise RuntimeError("simulated crash inside a compaction")
        return real(*args)

    broken, batches = [], []
    monkeypatch.setattr(compaction, step, break_off)
    run = lambda: maintained_trade_ingest(
        spark, kinesis_source(spark, "t", "us-east-1", "TRIM_HORIZON", capture=landing, batch_limit=1), table,
        ws.checkpoint("upkeep-test", table), batches=2, after_write=batches.append)
    with pytest.raises(Exception, match="simulated crash"):
        run()
    assert batches == [0, 1] and read_loaded(spark, table).count() == 20
    assert {tuple(row) for row in run().collect()} == {("1", "10", 30, 1), ("1", "11", 30, 1)}
    assert batches == [0, 1, 2, 3, 4, 5]
    assert sorted(int(row.tradeid) for row in read_loaded(spark, table).collect()) == list(range(60))
    assert spark.sql(f"SHOW PARTITIONS {attempts_table(table)}").count() == 1


def test_finished_compactions_leave_no_notes(spark):
    from tidewater.streaming.compaction import compact_loads
    ws = new_workspace(spark, "notes-test")
    landing, table = ws.path("capture"), ws.table("trades")
    for part in range(2):
        _append(spark, [_trade(i, str(i), 1771000000, "S") for i in range(part * 10, part * 10 + 10)], landing)
        stream = kinesis_source(spark, "t", "us-east-1", "TRIM_HORIZON", capture=landing)
        query = start_trade_ingest(spark, stream, table, ws.checkpoint("notes-test", table),
                                   trigger=trigger_options(available_now=True))
        run_until_caught_up(query, True)
    files = compact_loads(spark, table, committed={str(query.id): 1})
    assert [row.records for row in files.collect()] == [20]
    assert spark.sql(f"SHOW PARTITIONS {table}_compactions").count() == 0


def test_rows_of_a_batch_are_prepared_by_all_tasks_however_they_arrive(spark):
    from tidewater.streaming.writer import LoadWriter
    ws = new_workspace(spark, "spread-test")
    table, sizes = ws.table("lines"), []
    spark.sql(f"CREATE TABLE {table} (id bigint, load_id string) USING parquet PARTITIONED BY (load_id)")
    writer = LoadWriter({table: None}, prepare=lambda batch: sizes.extend(
        row["count"] for row in batch.groupBy(F.spark_partition_id()).count().collect()) or batch)
    writer.query_id = "q"
    writer._bound.set()
    width = spark.sparkContext.defaultParallelism
    writer(spark.range(0, 1000, 1, 1).union(spark.range(0, 0, 1, width)), 0)  # all rows in one of many partitions
    assert sum(sizes) == 1000 and len(sizes) >= width and max(sizes) <= 2000 / width
    assert read_loaded(spark, table).count() == 1000


def test_only_finished_rows_are_kept_when_no_rejects_are_wanted(spark, monkeypatch):
    from tidewater.plans import trades
    ws, kept = new_workspace(spark, "kept-test"), []
    monkeypatch.setattr(trades, "start_stream", lambda records, writer, *rest: kept.append(writer.prepare(records).columns))
    records = spark.createDataFrame([_trade(1, "1", 1771000000)], CAPTURE)
    trades.start_trade_ingest(spark, records, ws.table("trades"), ws.path("checkpoint"))
    assert "raw" not in kept[0] and "tradeid" in kept[0]
