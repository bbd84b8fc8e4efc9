"""The order-line transform: change messages or change-file rows to table rows.

A message arrives in one of two shapes, chosen by parameter and independent
of the transport: an envelope ``{"data": {...}, "metadata": {...}}`` or a flat
object holding the ten fields.  Change files carry the fields as typed
Parquet columns plus ``Op`` and ``CHANGE_TS``.  All routes end in the same
14 columns, partitioned by the order date's year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.payload import (decode_payload, envelope_metadata_map, envelope_row_image,
                                         flat_row_image, json_object, object_has_key, once)
from tidewater.functions.values import cast_date, decimal_money, partition_path, record_key, year_month
from tidewater.operators.columns import select_where
from tidewater.schemas import (MONEY, ORDER_LINE_FIELDS, ORDER_LINE_INT_FIELDS,
                               ORDER_LINE_MONEY_FIELDS, ORDER_LINE_TABLE)

SHAPES = ("envelope", "flat")


def row_images(records: DataFrame, payload: str, shape: str = "envelope",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the ten typed fields (upper case); nothing filtered."""
    if shape not in SHAPES:
        raise ValueError(f"shape must be one of {SHAPES}")
    image = envelope_row_image if shape == "envelope" else flat_row_image
    parsed = records.select(*keep, image(json_object(decode_payload(payload))).alias("img"))
    return parsed.select(*keep, *[F.col("img").getField(n).alias(n) for n in ORDER_LINE_FIELDS])


def derive_order_line_columns(images: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case the ten fields and add record_key, year, month and record_partition_key."""
    year, month = year_month("ORDER_DATE")
    return (images.select(
        *keep,
        *[F.col(n).alias(n.lower()) for n in ORDER_LINE_FIELDS],
        record_key("ORDER_ID", "LINE_ID").alias("record_key"),
        year.alias("year"), month.alias("month"))
        .withColumn("record_partition_key", partition_path("year", "month"))
        .select(*keep, *ORDER_LINE_TABLE.names))


def order_line_rows(records: DataFrame, payload: str, shape: str = "envelope",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Table rows of change messages; messages without a valid ORDER_DATE are dropped.

    The payload is parsed once per record (see :func:`select_where`).
    """
    if shape not in SHAPES:
        raise ValueError(f"shape must be one of {SHAPES}")
    image = envelope_row_image if shape == "envelope" else flat_row_image
    img = image(json_object(decode_payload(payload)))
    kept = select_where(records, keep, img, "img", lambda i: i["ORDER_DATE"].isNotNull())
    images = kept.select(*keep, *[F.col("img").getField(n).alias(n) for n in ORDER_LINE_FIELDS])
    return derive_order_line_columns(images, keep)


def typed_file_rows(file_rows: DataFrame) -> DataFrame:
    """Change-file rows with ``Op`` dropped, names upper-cased and the table's types.

    Names are matched without regard to case; ids become int, money
    decimal(38,10) exactly, and ORDER_DATE the UTC calendar date.
    """
    by_name = {c.upper(): c for c in file_rows.columns}
    types = {f.name.upper(): f.dataType for f in file_rows.schema.fields}
    cols = []
    for name in ORDER_LINE_FIELDS:
        src = by_name.get(name)
        if src is None:
            cols.append(F.lit(None).cast(_target_type(name)).alias(name))
        elif name in ORDER_LINE_INT_FIELDS:
            cols.append(F.col(src).try_cast("int").alias(name))
        elif name in ORDER_LINE_MONEY_FIELDS:
            cols.append(decimal_money(src).alias(name))
        else:
            cols.append(cast_date(src, types[name]).alias(name))
    return file_rows.select(*cols)


def file_order_lines(file_rows: DataFrame) -> DataFrame:
    """Table rows of change-file rows; nothing is dropped, NULL dates included."""
    return derive_order_line_columns(typed_file_rows(file_rows))


def _target_type(name: str) -> T.DataType:
    if name in ORDER_LINE_INT_FIELDS:
        return T.IntegerType()
    if name in ORDER_LINE_MONEY_FIELDS:
        return MONEY
    return T.DateType()


def rejected_envelopes(records: DataFrame, payload: str = "data", id_col: str = "seq_no") -> DataFrame:
    """Envelope messages the ingest drops, with the reason."""
    v = json_object(decode_payload(payload))
    parsed = records.select(F.col(id_col), v.alias("v"))
    image = envelope_row_image("v")
    reason = (F.when(~object_has_key("v"), F.lit("unparseable"))
              .when(~object_has_key("v", "$['data']"), F.lit("no_row_image"))
              .when(image.getField("ORDER_DATE").isNull(), F.lit("missing_order_date")))
    return parsed.select(id_col, reason.alias("reason")).filter(F.col("reason").isNotNull())


def envelope_metadata(records: DataFrame, payload: str = "data", id_col: str = "seq_no") -> DataFrame:
    """The metadata the envelope ingest discards, typed for ordering changes."""
    meta = records.select(F.col(id_col), envelope_metadata_map(json_object(decode_payload(payload))).alias("m"))
    tx = F.col("m").getItem("transaction-id")
    ts = F.col("m").getItem("timestamp")
    return (meta.filter(F.col("m").isNotNull()).select(
        id_col,
        F.col("m").getItem("operation").alias("operation"),
        F.col("m").getItem("record-type").alias("record_type"),
        F.col("m").getItem("schema-name").alias("schema_name"),
        F.col("m").getItem("table-name").alias("table_name"),
        F.when(tx.rlike(r"^-?[0-9]+$"), tx.try_cast("bigint")).alias("transaction_id"),
        F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")).alias("change_ts")))


def parse_order_records(records: DataFrame, payload: str, shape: str = "envelope",
                        id_col: str = "seq_no") -> DataFrame:
    """``id_col`` (when present), the typed row image ``img`` and the drop ``reason`` (NULL when kept).

    One parse feeds both the rows and the reject reasons.
    """
    image = envelope_row_image if shape == "envelope" else flat_row_image
    keep = [id_col] if id_col in records.columns else []
    parsed = records.select(*keep, json_object(decode_payload(payload)).alias("v"))
    prefix = "$['data']" if shape == "envelope" else "$"
    img = image("v")
    reason = (F.when(~object_has_key("v"), F.lit("unparseable"))
              .when(~object_has_key("v", prefix), F.lit("no_row_image"))
              .when(img.getField("ORDER_DATE").isNull(), F.lit("missing_order_date")))
    return parsed.select(*keep, img.alias("img"), reason.alias("reason"))


def order_line_rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Table rows of :func:`parse_order_records` output (filter on already parsed rows)."""
    images = (parsed.filter(F.col("reason").isNull())
              .select(*[F.col("img").getField(n).alias(n) for n in ORDER_LINE_FIELDS]))
    return derive_order_line_columns(images)


def rejects_from_parsed(parsed: DataFrame, id_col: str = "seq_no") -> DataFrame:
    """Dropped messages of :func:`parse_order_records` output, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(id_col, "reason")


def usable_change_events(records: DataFrame, payload: str = "data",
                         operations: tuple[str, ...] = ("load", "insert", "update", "delete")) -> DataFrame:
    """Data change events with a known operation and a LINE_ID, parsed once per record.

    Columns: the ten fields (lower case), operation, change_ts, transaction_id.
    """
    event = once(json_object(decode_payload(payload)),
                 lambda v: F.struct(envelope_row_image(v).alias("img"), envelope_metadata_map(v).alias("m")))

    def usable(e):
        return ((e["m"].getItem("record-type") == "data") & e["m"].getItem("operation").isin(*operations)
                & e["img"]["LINE_ID"].isNotNull())

    kept = select_where(records, (), event, "e", usable)
    tx = F.col("e.m").getItem("transaction-id")
    return kept.select(
        *[F.col("e.img").getField(n).alias(n.lower()) for n in ORDER_LINE_FIELDS],
        F.col("e.m").getItem("operation").alias("operation"),
        F.try_to_timestamp(F.col("e.m").getItem("timestamp"),
                           F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")).alias("change_ts"),
        F.when(tx.rlike(r"^-?[0-9]+$"), tx.try_cast("decimal(38,0)")).alias("transaction_id"))
