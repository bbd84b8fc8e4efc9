"""Reading a record stream from a chosen position into a file-sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TableDef
from tidewater.session import new_workspace
from tidewater.sources.files import announced_paths
from tidewater.sources.streams import kafka_source as topic_stream
from tidewater.sources.streams import kinesis_source as record_stream
from tidewater.streaming.writer import (LoadWriter, ensure_loaded_table, read_loaded, run_until_caught_up,
                                        start_stream, trigger_options)


def sink_stream(spark: SparkSession, records: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Copy a stream to a Parquet file sink until caught up; read the sink back by path.

    The file sink's own log makes the copy exactly-once across restarts.
    """
    query = (records.writeStream.format("parquet").option("path", folder)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(folder)


def kinesis_source(spark: SparkSession, data_dir: str, position: str = "TRIM_HORIZON") -> DataFrame:
    """Every record of the captured stream read from ``position``, payloads unchanged."""
    ws = new_workspace(spark, "kinesis_source")
    records = record_stream(spark, "trades", "us-east-1", position,
                            capture=f"{data_dir.rstrip('/')}/trade_records.parquet")
    return sink_stream(spark, records, ws.path("records"), ws.checkpoint("kinesis_source", "records"))


def kafka_source(spark: SparkSession, data_dir: str, offsets: str = "earliest") -> DataFrame:
    """Every record of the captured topic read from ``offsets``, bytes unchanged."""
    ws = new_workspace(spark, "kafka_source")
    records = topic_stream(spark, "localhost:9092", "shopdb.order_line", offsets,
                           capture=f"{data_dir.rstrip('/')}/order_topic.parquet")
    return sink_stream(spark, records, ws.path("records"), ws.checkpoint("kafka_source", "records"))


ANNOUNCEMENTS = TableDef(columns=(("seq_no", "bigint"), ("file_path", "string")))


def foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq_no, file_path) of every notice naming a path, appended batch by batch, replay-safely."""
    ws = new_workspace(spark, "foreach_batch")
    table = ws.table("announcements")
    ensure_loaded_table(spark, table, ANNOUNCEMENTS)
    notices = record_stream(spark, "file-notices", "us-east-1", "TRIM_HORIZON",
                            capture=f"{data_dir.rstrip('/')}/file_notices.parquet")
    writer = LoadWriter({table: lambda batch: announced_paths(batch, keep=("seq_no",))}, rows_per_file=None)
    query = start_stream(notices, writer, ws.checkpoint("foreach_batch", table), trigger_options(available_now=True))
    run_until_caught_up(query, True)
    return read_loaded(spark, table, ANNOUNCEMENTS)


# Reference SQL (DuckDB): every captured stream record, unchanged.
KINESIS_RECORDS_SQL = "SELECT data, partition_key, seq_no, arrival_ts FROM trade_records"

# Reference SQL (DuckDB): every captured topic record, unchanged.
KAFKA_RECORDS_SQL = "SELECT topic, msg_partition, msg_offset, key, value, msg_ts FROM order_topic"

# Reference SQL (DuckDB): (seq_no, file_path) of every notice naming a path.
ANNOUNCEMENTS_SQL = """
WITH src AS (SELECT seq_no, decode(data) AS t FROM file_notices),
f AS (SELECT seq_no, t->>'filePath' AS file_path FROM src
      WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT')
SELECT seq_no, file_path FROM f WHERE file_path IS NOT NULL
"""
