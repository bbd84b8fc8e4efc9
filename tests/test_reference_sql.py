"""Jobs compared with their reference SQL, on the small tables and on the odd ones."""

import pytest
from pyspark.sql import functions as F

from tests.compare import same_multiset
from tidewater.plans import fields, mutations, trades

FIELD_CASES = [
    (fields.decode_payload, fields.DECODE_PAYLOAD_SQL),
    (fields.flatten_struct, fields.FLATTEN_STRUCT_SQL),
    (fields.epoch_to_datetime, fields.EPOCH_TO_DATETIME_SQL),
    (fields.day_hour, fields.DAY_HOUR_SQL),
    (fields.pick_field, fields.PICK_FIELD_SQL),
    (fields.unwrap_envelope, fields.UNWRAP_ENVELOPE_SQL),
    (fields.decimal_money, fields.DECIMAL_MONEY_SQL),
    (fields.record_key, fields.RECORD_KEY_SQL),
    (fields.cast_date, fields.CAST_DATE_SQL),
    (fields.project_columns, fields.PROJECT_COLUMNS_SQL),
    (fields.lenient_add, fields.LENIENT_ADD_SQL),
]


@pytest.mark.parametrize("job,sql", FIELD_CASES, ids=[c[0].__name__ for c in FIELD_CASES])
def test_field_matches_reference_on_odd_rows(spark, odd_dir, job, sql):
    ok, diff = same_multiset(job(spark, odd_dir), odd_dir, sql)
    assert ok, diff


def test_delete_where_runs_both_deletes(spark, small_dir):
    left = mutations.delete_where(spark, small_dir)
    assert left.filter("id = 1 OR dt = '2026-03-01'").count() == 0
    assert mutations.delete_where(spark, small_dir, F.col("id") == 2).filter("id = 1").count() == 1


WRITTEN_SQL = f"""
WITH hit AS (SELECT dt, hh FROM mutable_rows WHERE id IN (SELECT id FROM row_upserts)
             UNION SELECT dt, hh FROM row_upserts)
SELECT 'overwrite', (SELECT COUNT(*) FROM hit), (SELECT COUNT(*) FROM ({mutations.MERGE_UPSERT_SQL})),
       (SELECT COUNT(*) FROM ({mutations.MERGE_UPSERT_SQL})) - (SELECT COUNT(*) FROM mutable_rows)
"""


def test_write_summary_describes_the_merge(spark, small_dir):
    found = mutations.write_summary(spark, small_dir).select(
        "operation", "changed_partitions", "total_records", F.col("added_records") - F.col("deleted_records"))
    ok, diff = same_multiset(found, small_dir, WRITTEN_SQL)
    assert ok, diff


def test_trade_replays_match_reference(spark, odd_dir):
    ok, diff = same_multiset(trades.trade_replays(spark, odd_dir), odd_dir, trades.TRADE_REPLAYS_SQL)
    assert ok, diff


ARRIVAL_EXACT_SQL = """
WITH src AS (SELECT arrival_ts, decode(data) AS t FROM trade_records),
obj AS (SELECT arrival_ts, t->>'timestamp' AS ts FROM src WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
e AS (SELECT arrival_ts, CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ev FROM obj),
l AS (SELECT ev, CAST(floor(epoch(arrival_ts)) AS BIGINT) - ev AS lag FROM e WHERE ev IS NOT NULL)
SELECT CAST(make_timestamp(CAST(floor(ev / 86400) AS BIGINT) * 86400000000) AS DATE) AS event_day, COUNT(*) AS records,
       SUM(CASE WHEN lag > 86400 THEN 1 ELSE 0 END) AS late_records, MAX(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""


def test_arrival_lag_exact_columns(spark, small_dir):
    job = trades.arrival_lag(spark, small_dir).select("event_day", "records", "late_records", "max_lag_seconds")
    ok, diff = same_multiset(job, small_dir, ARRIVAL_EXACT_SQL)
    assert ok, diff
    rows = trades.arrival_lag(spark, small_dir).collect()
    assert all(r.p50_lag_seconds <= r.max_lag_seconds and r.p99_lag_seconds <= r.max_lag_seconds for r in rows)
