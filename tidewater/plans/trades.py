"""Trade ingest: trade messages from a record stream to a (day, hour) table.

The job creates its target if absent, reads the stream from a chosen
position, parses each payload once, appends the trade rows and the rejected
records to two tables on every micro-batch, and checkpoints per job and
table.  Events of any age go to the partition of their own event time; no
watermark or state is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payload import decode_payload, json_texts, trade_message
from tidewater.functions.values import epoch_seconds
from tidewater.operators.trades import (daily_bars, hourly_notional, parse_trade_records, rejects_from_parsed,
                                        trade_rows, trade_rows_from_parsed)
from tidewater.schemas import TRADE_TABLE, TableDef
from tidewater.session import Workspace, input_table, new_workspace
from tidewater.sources.streams import kafka_source, kinesis_source
from tidewater.streaming.compaction import DEFAULT_TARGET_BYTES, compact_every, compact_loads
from tidewater.streaming.progress import ProgressRecorder
from tidewater.streaming.writer import (LoadWriter, ensure_loaded_table, read_loaded, run_until_caught_up,
                                        start_stream, trigger_options)
from tidewater.tables.ddl import create_table, table_location
from tidewater.tables.writes import fanout_write as append_fanout
from tidewater.tables.writes import table_scan

REJECTS_TABLE = TableDef(columns=(("seq_no", "bigint"), ("reason", "string"), ("raw", "string")))
KINESIS_JOB = "trade_ingest_kinesis"
KAFKA_JOB = "trade_ingest_kafka"


def start_trade_ingest(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                       payload: str = "data", id_col: str = "seq_no", rejects_table: str | None = None,
                       trigger: dict | None = None, rows_per_file: int | None = 1_000_000,
                       after_write=None, query_name: str | None = None, before_write=None):
    """Start the trade ingest on a stream of records; returns the running query."""
    ensure_loaded_table(spark, table, TRADE_TABLE)
    if rejects_table:
        ensure_loaded_table(spark, rejects_table, REJECTS_TABLE)
        targets = {table: trade_rows_from_parsed, rejects_table: lambda parsed: rejects_from_parsed(parsed, id_col)}
        prepare = lambda batch: parse_trade_records(batch, payload, (id_col,))
    else:
        # The writer keeps what is prepared, so without rejects that is the finished rows and not the raw messages too.
        targets, prepare = {table: None}, lambda batch: trade_rows(batch, payload)
    writer = LoadWriter(targets, prepare=prepare, rows_per_file=rows_per_file, after_write=after_write, before_write=before_write)
    trig = trigger_options() if trigger is None else trigger
    return start_stream(records, writer, checkpoint, trig, query_name)


def captured_kinesis_trades(spark: SparkSession, data_dir: str, position: str = "TRIM_HORIZON") -> DataFrame:
    """The captured trade stream, read as a Kinesis stream from ``position``."""
    return kinesis_source(spark, "trades", "us-east-1", position,
                          capture=f"{data_dir.rstrip('/')}/trade_records.parquet")


def ingest_trades(spark: SparkSession, records: DataFrame, ws: Workspace, job: str = KINESIS_JOB,
                  payload: str = "data", id_col: str = "seq_no", available_now: bool = True,
                  interval: str | None = "1 minute", with_rejects: bool = False,
                  listener: ProgressRecorder | None = None) -> tuple[str, str | None, object]:
    """Run the trade ingest over a stream until it has caught up.

    Returns (trade table, reject table or None, finished query).
    """
    table = ws.table("trades")
    rejects = ws.table("trade_rejects") if with_rejects else None
    if listener is not None:
        spark.streams.addListener(listener)
    try:
        query = start_trade_ingest(spark, records, table, ws.checkpoint(job, table), payload=payload,
                                   id_col=id_col, rejects_table=rejects,
                                   trigger=trigger_options(interval, available_now))
        run_until_caught_up(query, available_now)
        if listener is not None:
            listener.wait_terminated(str(query.id))
    finally:
        if listener is not None:
            spark.streams.removeListener(listener)
    return table, rejects, query


def trade_ingest_kinesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows after ingesting the whole captured stream from its oldest record."""
    ws = new_workspace(spark, KINESIS_JOB)
    table, _, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws)
    return read_loaded(spark, table)


def topic_trades(spark: SparkSession, servers: str, topic: str, offsets: str = "earliest", capture: str | None = None,
                 batch_limit: int | None = None) -> DataFrame:
    """Trade rows after ingesting a topic, or a capture of one, from the given offsets until it is caught up."""
    ws = new_workspace(spark, KAFKA_JOB)
    records = kafka_source(spark, servers, topic, offsets, capture, batch_limit)
    table, _, _ = ingest_trades(spark, records, ws, job=KAFKA_JOB, payload="value", id_col="msg_offset")
    return read_loaded(spark, table)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the trade ingest drops, written to a reject table beside it."""
    ws = new_workspace(spark, "rejected_messages")
    _, rejects, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws, with_rejects=True)
    return read_loaded(spark, rejects)


def trade_hourly_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and notional per symbol and event hour, read from the ingested table."""
    ws = new_workspace(spark, "trade_hourly_notional")
    table, _, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws)
    return hourly_notional(read_loaded(spark, table))


def late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (day, hour) partition after the ingest; late events count where they belong."""
    ws = new_workspace(spark, "late_event_routing")
    table, _, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws)
    return read_loaded(spark, table).groupBy("day", "hour").agg(F.count(F.lit(1)).alias("rows"))


def micro_batch_trigger(spark: SparkSession, data_dir: str, interval: str = "60 seconds",
                        available_now: bool = False) -> DataFrame:
    """The ingest on a processing-time trigger, stopped once it has caught up."""
    ws = new_workspace(spark, "micro_batch_trigger")
    table, _, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws, job="micro_batch_trigger",
                                available_now=available_now, interval=interval)
    return read_loaded(spark, table)


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's rows read back by path from the table's folder."""
    ws = new_workspace(spark, "stream_append")
    table, _, _ = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws, job="stream_append")
    schema = spark.table(table).schema
    by_path = spark.read.schema(schema).parquet(table_location(spark, table))
    return by_path.drop("load_id")


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per completed micro-batch of the ingest: batch id and records read."""
    ws = new_workspace(spark, "stream_progress")
    recorder = ProgressRecorder()
    _, _, query = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws, job="stream_progress", listener=recorder)
    return recorder.batches(spark, str(query.id))


def fanout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows written in arrival order to a (day, hour) table, read back by partition."""
    ws = new_workspace(spark, "fanout_write")
    table = ws.table("trades_fanout")
    create_table(spark, table, TRADE_TABLE)
    records = input_table(spark, data_dir, "trade_records").sortWithinPartitions("seq_no")
    append_fanout(trade_rows(records), table)
    return table_scan(spark, table)


def target_size_write(spark: SparkSession, data_dir: str, target_bytes: int | None = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Files of the ingested trade table after compacting its committed loads."""
    ws = new_workspace(spark, "target_size_write")
    table, _, query = ingest_trades(spark, captured_kinesis_trades(spark, data_dir), ws, job="target_size_write")
    progress = query.lastProgress
    committed = {str(query.id): int(progress["batchId"])} if progress else {}
    listing = compact_loads(spark, table, target_bytes, committed)
    return listing.select("file_path", "day", "hour", "records", "bytes")


def maintained_trade_ingest(spark: SparkSession, records: DataFrame, table: str, checkpoint: str, batches: int = 4,
                            target_bytes: int | None = DEFAULT_TARGET_BYTES, after_write=None) -> DataFrame:
    """Work off a backlog of trades while keeping their table compact; returns rows and files per (day, hour).

    ``records`` is a stream whose source limits a micro-batch.  The table is
    compacted before every ``batches``-th micro-batch, and once more at the end.
    A call with the same checkpoint resumes after the last finished batch.
    """
    query = start_trade_ingest(spark, records, table, checkpoint, trigger=trigger_options(available_now=True),
                               before_write=compact_every(batches, target_bytes), after_write=after_write)
    run_until_caught_up(query, True)
    progress = query.lastProgress
    files = compact_loads(spark, table, target_bytes, {str(query.id): int(progress["batchId"])} if progress else None)
    return files.groupBy("day", "hour").agg(F.sum("records").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"))


# Reference SQL (DuckDB) for the trade rows of the whole captured stream.
TRADE_ROWS_SQL = """
WITH src AS (SELECT seq_no, decode(data) AS t FROM trade_records),
obj AS (SELECT seq_no, t FROM src WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
f AS (
  SELECT seq_no, t->>'$.tradeId' AS tradeid, t->>'$.symbol' AS symbol, t->>'$.quantity' AS quantity,
         t->>'$.price' AS price, t->>'$.timestamp' AS "timestamp", t->>'$.description' AS description,
         t->>'$.traderName' AS tradername, t->>'$.traderFirm' AS traderfirm
  FROM obj),
k AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '-?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS secs
  FROM f WHERE tradeid IS NOT NULL),
d AS (
  SELECT *, CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END AS ts
  FROM k)
SELECT tradeid, symbol, quantity, price, "timestamp", description, tradername, traderfirm,
       tradeid || '#' || "timestamp" AS record_key,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS trade_datetime,
       CAST(day(ts) AS VARCHAR) AS day, CAST(hour(ts) AS VARCHAR) AS hour
FROM d
"""

# Reference SQL (DuckDB) for the records the trade ingest drops.
TRADE_REJECTS_SQL = """
WITH src AS (SELECT seq_no, decode(data) AS t FROM trade_records)
SELECT seq_no,
       CASE WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'unparseable'
            ELSE 'missing_tradeid' END AS reason,
       t AS raw
FROM src
WHERE t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' OR (t->>'$.tradeId') IS NULL
"""

# Reference SQL (DuckDB) for trades and notional per symbol and UTC event hour.
HOURLY_NOTIONAL_SQL = """
WITH rows AS (""" + TRADE_ROWS_SQL + """),
n AS (
  SELECT symbol, CAST(strptime(substr(trade_datetime, 1, 13), '%Y-%m-%d %H') AS TIMESTAMP) AS trade_hour,
         TRY_CAST(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') AS DECIMAL(30,10))
           * TRY_CAST(regexp_replace(price, '^\\s+|\\s+$', '', 'g') AS DECIMAL(30,10)) AS product
  FROM rows WHERE trade_datetime IS NOT NULL)
SELECT symbol, trade_hour, COUNT(*) AS trades, CAST(SUM(product) AS DECIMAL(38,6)) AS notional
FROM n GROUP BY symbol, trade_hour
"""

# Reference SQL (DuckDB) for the daily price bars.
DAILY_TRADE_BARS_SQL = """
WITH src AS (SELECT seq_no, decode(data) AS t FROM trade_records),
obj AS (SELECT seq_no, t->>'tradeId' AS id, t->>'symbol' AS symbol, t->>'timestamp' AS ts,
               TRY_CAST(regexp_replace(t->>'quantity', '^\\s+|\\s+$', '', 'g') AS DECIMAL(19,8)) AS q,
               TRY_CAST(regexp_replace(t->>'price', '^\\s+|\\s+$', '', 'g') AS DECIMAL(19,8)) AS p
        FROM src WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND (t->>'tradeId') IS NOT NULL),
once AS (SELECT * FROM obj QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1),
good AS (SELECT symbol, CAST(ts AS BIGINT) AS moment, seq_no, q, p FROM once
         WHERE regexp_full_match(ts, '-?[0-9]+') AND q IS NOT NULL AND p IS NOT NULL)
SELECT symbol, CAST(make_timestamp(moment * 1000000) AS DATE) AS trade_date, arg_min(p, (moment, seq_no)) AS open, max(p) AS high,
       min(p) AS low, arg_max(p, (moment, seq_no)) AS close, SUM(q) AS volume,
       CASE WHEN SUM(q) <> 0 THEN CAST(SUM(p * q) AS DOUBLE) / CAST(SUM(q) AS DOUBLE) END AS vwap, COUNT(*) AS trades
FROM good GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for row counts per (day, hour) partition after the ingest.
LATE_ROUTING_SQL = """
WITH rows AS (""" + TRADE_ROWS_SQL + """)
SELECT day, hour, COUNT(*) AS rows FROM rows GROUP BY day, hour
"""


def _message_field(payload: str, name: str):
    return trade_message(json_texts(decode_payload(payload))).getField(name)


def replayed_payloads(records: DataFrame, payload: str = "data", id_col: str = "seq_no") -> DataFrame:
    """Payloads delivered more than once: digest, symbol, first and last sequence number, copies.

    Grouping is by the SHA-256 digest of the payload bytes and combines
    partially before the shuffle, so a payload replayed many times costs one
    row per task.
    """
    keyed = records.filter(F.col(payload).isNotNull()).select(
        F.sha2(F.col(payload), 256).alias("payload_sha256"), F.col(id_col),
        _message_field(payload, "symbol").alias("symbol"))
    return (keyed.groupBy("payload_sha256")
            .agg(F.min("symbol").alias("symbol"), F.min(id_col).alias("first_seq_no"),
                 F.max(id_col).alias("last_seq_no"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def trade_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer replays in the captured trade stream (the ingest keeps them; this reports them)."""
    return replayed_payloads(input_table(spark, data_dir, "trade_records"))


def daily_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price bars per symbol from the captured trade stream, every trade counted once."""
    records = input_table(spark, data_dir, "trade_records")
    return daily_bars(trade_rows(records, keep=("seq_no",)))


def arrival_lags(records: DataFrame, payload: str = "data") -> DataFrame:
    """Per UTC event day: records, records over a day late, and the arrival lag in seconds.

    Lag is arrival time minus event time, for records whose event time is
    whole epoch seconds.  The median and 99th percentile are approximate (a
    bounded sketch per group, so a busy day never gathers its values in one
    place); counts and the maximum are exact.
    """
    event = epoch_seconds(_message_field(payload, "timestamp"))
    lagged = (records.select(event.alias("event"), (F.unix_seconds("arrival_ts") - event).alias("lag"))
              .filter(F.col("lag").isNotNull()))
    day = F.date_from_unix_date(F.floor(F.col("event") / 86400).cast("int"))
    return (lagged.groupBy(day.alias("event_day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.when(F.col("lag") > 86400, 1).otherwise(0)).cast("bigint").alias("late_records"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.percentile_approx("lag", 0.5).alias("p50_lag_seconds"),
                 F.percentile_approx("lag", 0.99).alias("p99_lag_seconds")))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of the captured trade stream per event day, to size late-event handling."""
    return arrival_lags(input_table(spark, data_dir, "trade_records"))


# Reference SQL (DuckDB) for payloads delivered more than once.
TRADE_REPLAYS_SQL = """
WITH src AS (SELECT seq_no, data, decode(data) AS t FROM trade_records WHERE data IS NOT NULL),
s AS (SELECT seq_no, sha256(data) AS payload_sha256,
             CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS obj FROM src),
k AS (SELECT seq_no, payload_sha256, obj->>'symbol' AS symbol FROM s)
SELECT payload_sha256, MIN(symbol) AS symbol, MIN(seq_no) AS first_seq_no, MAX(seq_no) AS last_seq_no,
       COUNT(*) AS copies
FROM k GROUP BY payload_sha256 HAVING COUNT(*) > 1
"""
