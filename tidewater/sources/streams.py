"""Record streams: Kinesis, Kafka, and captures of either stored as Parquet.

Both transports are normalised to one column layout.  A Kinesis record
exposes ``data``, ``partition_key``, ``seq_no`` and ``arrival_ts``; a Kafka
record ``topic``, ``msg_partition``, ``msg_offset``, ``key``, ``value`` and
``msg_ts``.  A capture (records of a stream saved as Parquet, for replays,
backfills and tests) is read with Spark's file source and exposes the same
columns, so every job runs unchanged on a live stream or a capture.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import qualified

KINESIS_POSITIONS = ("TRIM_HORIZON", "LATEST")
KAFKA_OFFSETS = ("earliest", "latest")


def kinesis_endpoint(region: str) -> str:
    return f"https://kinesis.{region}.amazonaws.com"


def kinesis_options(stream_name: str, region: str, starting_position: str = "LATEST",
                    use_instance_profile: bool | None = None, batch_limit: int | None = None) -> dict[str, str]:
    """Options of the Kinesis source; the endpoint follows from the region."""
    if starting_position.upper() not in KINESIS_POSITIONS:
        raise ValueError(f"starting position must be one of {KINESIS_POSITIONS}")
    opts = {"streamName": stream_name, "endpointUrl": kinesis_endpoint(region),
            "startingposition": starting_position.upper()}
    if use_instance_profile is not None:
        opts["awsUseInstanceProfile"] = str(use_instance_profile).lower()
    if batch_limit is not None:
        opts["kinesis.executor.maxFetchRecordsPerShard"] = str(batch_limit)
    return opts


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  batch_limit: int | None = None) -> dict[str, str]:
    """Options of the Kafka source."""
    if starting_offsets not in KAFKA_OFFSETS:
        raise ValueError(f"starting offsets must be one of {KAFKA_OFFSETS}")
    limit = {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, **limit}


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of a Parquet capture (one file or a folder of files).

    Files added to a capture folder later are picked up by later batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    system, place = qualified(spark, path)
    if system.getFileStatus(place).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _after_start(df: DataFrame, time_col: str) -> DataFrame:
    start = dt.datetime.now(dt.timezone.utc)
    return df.filter(F.col(time_col) > F.lit(start))


def kinesis_source(spark: SparkSession, stream_name: str, region: str,
                   starting_position: str = "LATEST", capture: str | None = None,
                   use_instance_profile: bool | None = None, batch_limit: int | None = None) -> DataFrame:
    """A Kinesis stream as (data, partition_key, seq_no, arrival_ts).

    ``TRIM_HORIZON`` reads from the oldest record, ``LATEST`` only records
    arriving after the query starts.  With ``capture`` the records come from
    a Parquet capture of the stream instead of the service.  ``batch_limit``
    bounds what one micro-batch takes: records of each shard, or files of a
    capture.
    """
    opts = kinesis_options(stream_name, region, starting_position, use_instance_profile, batch_limit)
    if capture is not None:
        records = capture_stream(spark, capture, batch_limit).select("data", "partition_key", "seq_no", "arrival_ts")
        return _after_start(records, "arrival_ts") if opts["startingposition"] == "LATEST" else records
    raw = spark.readStream.format("kinesis").options(**opts).load()
    return raw.select(F.col("data"), F.col("partitionKey").alias("partition_key"),
                      F.col("sequenceNumber").try_cast("bigint").alias("seq_no"),
                      F.col("approximateArrivalTimestamp").alias("arrival_ts"))


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", capture: str | None = None,
                 batch_limit: int | None = None) -> DataFrame:
    """A Kafka topic as (topic, msg_partition, msg_offset, key, value, msg_ts).

    ``earliest`` reads every partition from its first offset, ``latest`` only
    records produced after the start.  With ``capture`` the records come from
    a Parquet capture of the topic.  ``batch_limit`` bounds what one micro-batch
    takes: offsets of the topic, or files of a capture.
    """
    opts = kafka_options(bootstrap_servers, topic, starting_offsets, batch_limit)
    if capture is not None:
        records = capture_stream(spark, capture, batch_limit).select(
            "topic", "msg_partition", "msg_offset", "key", "value", "msg_ts")
        return _after_start(records, "msg_ts") if starting_offsets == "latest" else records
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select("topic", F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"), "key", "value",
                      F.col("timestamp").alias("msg_ts"))
