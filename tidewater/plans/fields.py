"""Column-level views of the captured inputs: each applies one function or operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payload import (decode_payload as payload_text, envelope_metadata_map,
                                         envelope_row_image, flat_row_image, json_object, json_texts,
                                         trade_message)
from tidewater.functions.payload import pick_field as field_of
from tidewater.functions.values import cast_date as to_utc_date
from tidewater.functions.values import day_hour as day_and_hour
from tidewater.functions.values import epoch_to_datetime as datetime_text
from tidewater.functions.values import lenient_add as add_as_numbers
from tidewater.functions.values import partition_path as year_month_path
from tidewater.functions.values import record_key as key_of
from tidewater.functions.values import year_month as year_and_month
from tidewater.operators.columns import drop_columns as without
from tidewater.operators.columns import filter_not_null as with_value
from tidewater.operators.columns import lowercase_columns as lowered
from tidewater.operators.columns import project_columns as projected
from tidewater.operators.order_lines import row_images
from tidewater.operators.trades import parse_trades, valid_trades
from tidewater.session import input_table


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade record's payload as text."""
    return input_table(spark, data_dir, "trade_records").select("seq_no", payload_text("data").alias("payload"))


def parse_json_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade record's payload parsed against the eight text fields."""
    records = input_table(spark, data_dir, "trade_records")
    return records.select("seq_no", trade_message(json_texts(payload_text("data"))).alias("parsed"))


def parse_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope parsed into a typed row image and a text map of metadata."""
    records = input_table(spark, data_dir, "order_envelopes")
    parsed = records.select("seq_no", json_object(payload_text("data")).alias("v"))
    return parsed.select("seq_no", envelope_row_image("v").alias("data"),
                         envelope_metadata_map("v").alias("metadata"))


def decimal_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money fields of each flat topic record as decimal(38,10)."""
    records = input_table(spark, data_dir, "order_topic")
    parsed = records.select("topic", "msg_partition", "msg_offset",
                            flat_row_image(json_object(payload_text("value"))).alias("img"))
    return parsed.select("topic", "msg_partition", "msg_offset",
                         *[F.col("img").getField(n).alias(n.lower())
                           for n in ["UNIT_PRICE", "DISCOUNT", "SUPPLY_COST", "TAX"]])


def record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_id#line_id of each flat topic record."""
    records = input_table(spark, data_dir, "order_topic")
    images = row_images(records, "value", "flat", keep=("topic", "msg_partition", "msg_offset"))
    return images.select("topic", "msg_partition", "msg_offset",
                         key_of("ORDER_ID", "LINE_ID").alias("record_key"))


def partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """year=Y/month=M of each source line's UTC order date."""
    lines = input_table(spark, data_dir, "line_source")
    date = to_utc_date("ORDER_DATE", lines.schema["ORDER_DATE"].dataType)
    year, month = year_and_month(date)
    return lines.select("LINE_ID", year_month_path(year, month).alias("record_partition_key"))


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight trade fields of each record as columns, nothing filtered."""
    return parse_trades(input_table(spark, data_dir, "trade_records"), keep=("seq_no",))


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten row-image fields of each envelope, metadata dropped."""
    return row_images(input_table(spark, data_dir, "order_envelopes"), "data", "envelope", keep=("seq_no",))


def pick_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The announced file path of each notice."""
    notices = input_table(spark, data_dir, "file_notices")
    return notices.select("seq_no", field_of(json_object(payload_text("data")), "filePath").alias("file_path"))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-file rows with every column name lower-cased."""
    return lowered(input_table(spark, data_dir, "change_file_rows"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-file rows without the operation column."""
    return without(input_table(spark, data_dir, "change_file_rows"), "Op")


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date of each change-file row's order date."""
    rows = input_table(spark, data_dir, "change_file_rows")
    return rows.select("file_path", "LINE_ID", "CHANGE_TS",
                       to_utc_date("ORDER_DATE", rows.schema["ORDER_DATE"].dataType).alias("order_date"))


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded year and month texts of each source line's UTC order date."""
    lines = input_table(spark, data_dir, "line_source")
    year, month = year_and_month(to_utc_date("ORDER_DATE", lines.schema["ORDER_DATE"].dataType))
    return lines.select("LINE_ID", year.alias("year"), month.alias("month"))


def _valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(input_table(spark, data_dir, "trade_records"), keep=("seq_no",))


def epoch_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC datetime text of each kept trade's epoch-second timestamp."""
    return _valid_trades(spark, data_dir).select(
        "seq_no", "timestamp", datetime_text("timestamp").alias("trade_datetime"))


def day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded day-of-month and hour of each kept trade's event time."""
    day, hour = day_and_hour("timestamp")
    return _valid_trades(spark, data_dir).select("seq_no", day.alias("day"), hour.alias("hour"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records whose tradeId is present (an empty string counts), with the eight fields."""
    return with_value(parse_trades(input_table(spark, data_dir, "trade_records"), keep=("seq_no",)), "tradeId")


def lenient_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """name + hh of each sample row, both read as numbers."""
    rows = input_table(spark, data_dir, "mutable_rows")
    return rows.select("id", "name", add_as_numbers("name", "hh").alias("result"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, aliased and derived order-line columns of each source line."""
    lines = input_table(spark, data_dir, "line_source")
    date = to_utc_date("ORDER_DATE", lines.schema["ORDER_DATE"].dataType)
    year, month = year_and_month(date)
    return projected(lines, {
        "line_id": "LINE_ID", "order_id": "ORDER_ID", "quantity": "QUANTITY", "order_date": date,
        "record_key": key_of("ORDER_ID", "LINE_ID"), "year": year, "month": month,
        "record_partition_key": year_month_path(year, month)})



_TRADE_KEYS = ["tradeId", "symbol", "quantity", "price", "timestamp", "description", "traderName", "traderFirm"]
_OBJECT = "t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'"

# Reference SQL (DuckDB): each trade payload as text.
DECODE_PAYLOAD_SQL = "SELECT seq_no, decode(data) AS payload FROM trade_records"

# Reference SQL (DuckDB): the eight trade fields of every record, NULL for non-objects.
FLATTEN_STRUCT_SQL = f"""
WITH src AS (SELECT seq_no, decode(data) AS t FROM trade_records),
obj AS (SELECT seq_no, t FROM src WHERE {_OBJECT}),
f AS (SELECT seq_no, {", ".join(f"t->>'{k}' AS {k}" for k in _TRADE_KEYS)} FROM obj)
SELECT src.seq_no, {", ".join(f"f.{k}" for k in _TRADE_KEYS)}
FROM src LEFT JOIN f ON f.seq_no = src.seq_no
"""

# Reference SQL (DuckDB): records with a tradeId, with the eight fields.
FILTER_NOT_NULL_SQL = f"SELECT * FROM ({FLATTEN_STRUCT_SQL}) WHERE tradeId IS NOT NULL"

# Reference SQL (DuckDB): UTC datetime text of each kept trade's epoch seconds.
EPOCH_TO_DATETIME_SQL = f"""
WITH k AS (SELECT seq_no, "timestamp",
                  CASE WHEN regexp_full_match("timestamp", '-?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS secs
           FROM ({FILTER_NOT_NULL_SQL}))
SELECT seq_no, "timestamp",
       strftime(CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END,
                '%Y-%m-%d %H:%M:%S') AS trade_datetime
FROM k
"""

# Reference SQL (DuckDB): unpadded day of month and hour of each kept trade.
DAY_HOUR_SQL = f"""
WITH d AS (SELECT seq_no, strptime(trade_datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM ({EPOCH_TO_DATETIME_SQL}))
SELECT seq_no, CAST(day(ts) AS VARCHAR) AS day, CAST(hour(ts) AS VARCHAR) AS hour FROM d
"""

# Reference SQL (DuckDB): the announced path of each notice.
PICK_FIELD_SQL = f"""
WITH src AS (SELECT seq_no, decode(data) AS t FROM file_notices),
f AS (SELECT seq_no, t->>'filePath' AS file_path FROM src WHERE {_OBJECT})
SELECT src.seq_no, f.file_path FROM src LEFT JOIN f ON f.seq_no = src.seq_no
"""

# Reference SQL (DuckDB): change-file rows with lower-case names.
LOWERCASE_COLUMNS_SQL = """
SELECT file_path, Op AS op, CHANGE_TS AS change_ts, LINE_ID AS line_id, LINE_NUMBER AS line_number,
       ORDER_ID AS order_id, PRODUCT_ID AS product_id, QUANTITY AS quantity, UNIT_PRICE AS unit_price,
       DISCOUNT AS discount, SUPPLY_COST AS supply_cost, TAX AS tax, ORDER_DATE AS order_date
FROM change_file_rows
"""

# Reference SQL (DuckDB): change-file rows without Op.
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (Op) FROM change_file_rows"

# Reference SQL (DuckDB): the UTC calendar date of each change-file row's order date.
CAST_DATE_SQL = "SELECT file_path, LINE_ID, CHANGE_TS, CAST(ORDER_DATE AS DATE) AS order_date FROM change_file_rows"

# Reference SQL (DuckDB): unpadded year and month of each source line's order date.
YEAR_MONTH_SQL = """
SELECT LINE_ID, CAST(year(CAST(ORDER_DATE AS DATE)) AS VARCHAR) AS year,
       CAST(month(CAST(ORDER_DATE AS DATE)) AS VARCHAR) AS month
FROM line_source
"""

# Reference SQL (DuckDB): year=Y/month=M of each source line.
PARTITION_PATH_SQL = f"SELECT LINE_ID, 'year=' || year || '/month=' || month AS record_partition_key FROM ({YEAR_MONTH_SQL})"

# Reference SQL (DuckDB): selected and derived columns of each source line.
PROJECT_COLUMNS_SQL = """
WITH d AS (SELECT *, CAST(ORDER_DATE AS DATE) AS od FROM line_source)
SELECT LINE_ID AS line_id, ORDER_ID AS order_id, QUANTITY AS quantity, od AS order_date,
       CAST(ORDER_ID AS VARCHAR) || '#' || CAST(LINE_ID AS VARCHAR) AS record_key,
       CAST(year(od) AS VARCHAR) AS year, CAST(month(od) AS VARCHAR) AS month,
       'year=' || CAST(year(od) AS VARCHAR) || '/month=' || CAST(month(od) AS VARCHAR) AS record_partition_key
FROM d
"""

# Reference SQL (DuckDB): name + hh read as numbers.
LENIENT_ADD_SQL = r"""
WITH s AS (SELECT id, name, regexp_replace(name, '^\s+|\s+$', '', 'g') AS a,
                  regexp_replace(hh, '^\s+|\s+$', '', 'g') AS b FROM mutable_rows)
SELECT id, name,
       CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(a AS DOUBLE) + TRY_CAST(b AS DOUBLE) END AS result
FROM s
"""


def _envelope_images() -> str:
    from tidewater.plans.order_lines import ENVELOPE_IMAGES_SQL
    return ENVELOPE_IMAGES_SQL


def _flat_images() -> str:
    from tidewater.plans.order_lines import _typed_image_sql
    return f"""
WITH src AS (SELECT topic, msg_partition, msg_offset, decode(value) AS t FROM order_topic),
obj AS (SELECT topic, msg_partition, msg_offset, t FROM src WHERE {_OBJECT}),
img AS (SELECT topic, msg_partition, msg_offset, {_typed_image_sql('t')} FROM obj)
SELECT src.topic, src.msg_partition, src.msg_offset, img.* EXCLUDE (topic, msg_partition, msg_offset)
FROM src LEFT JOIN img
  ON img.topic = src.topic AND img.msg_partition = src.msg_partition AND img.msg_offset = src.msg_offset
"""


# Reference SQL (DuckDB): the ten typed fields of every envelope, NULL without a data object.
UNWRAP_ENVELOPE_SQL = f"""
WITH img AS ({_envelope_images()})
SELECT e.seq_no, img.* EXCLUDE (seq_no) FROM order_envelopes e LEFT JOIN img ON img.seq_no = e.seq_no
"""

# Reference SQL (DuckDB): money fields of every flat topic record.
DECIMAL_MONEY_SQL = f"""
SELECT topic, msg_partition, msg_offset, UNIT_PRICE AS unit_price, DISCOUNT AS discount,
       SUPPLY_COST AS supply_cost, TAX AS tax
FROM ({_flat_images()})
"""

# Reference SQL (DuckDB): order_id#line_id of every flat topic record.
RECORD_KEY_SQL = f"""
SELECT topic, msg_partition, msg_offset, CAST(ORDER_ID AS VARCHAR) || '#' || CAST(LINE_ID AS VARCHAR) AS record_key
FROM ({_flat_images()})
"""
