"""The trade transform: payload bytes to the 12-column trade row.

One projection decodes and parses the payload; the next lifts the fields;
records without a ``tradeId`` are dropped; the record key and the event-time
partition values are derived from the epoch ``timestamp`` text.  There is no
watermark and no state: an event of any age lands in the partition its own
time names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payload import decode_payload, json_texts, trade_message
from tidewater.functions.values import day_hour, epoch_to_datetime, lenient_decimal, record_key
from tidewater.operators.columns import select_where
from tidewater.schemas import TRADE_FIELDS, TRADE_TABLE


def parse_trade_records(records: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, the payload text ``raw`` and the parsed message struct ``msg``.

    ``msg`` is NULL when the payload is NULL, empty or not a JSON object.
    """
    text = decode_payload(payload)
    return records.select(*keep, text.alias("raw"), trade_message(json_texts(text)).alias("msg"))


def parse_trades(records: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the eight trade fields (original case), nothing filtered."""
    parsed = records.select(*keep, trade_message(json_texts(decode_payload(payload))).alias("msg"))
    return parsed.select(*keep, *[F.col("msg").getField(n).alias(n) for n in TRADE_FIELDS])


def derive_trade_columns(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case names plus record_key, trade_datetime, day and hour."""
    day, hour = day_hour("timestamp")
    return fields.select(
        *keep,
        *[F.col(n).alias(n.lower()) for n in TRADE_FIELDS],
        record_key("tradeId", "timestamp").alias("record_key"),
        epoch_to_datetime("timestamp").alias("trade_datetime"),
        day.alias("day"), hour.alias("hour"))


def trade_rows_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trade table rows of :func:`parse_trade_records` output."""
    fields = (parsed.filter(F.col("msg.tradeId").isNotNull())
              .select(*keep, *[F.col("msg").getField(n).alias(n) for n in TRADE_FIELDS]))
    return derive_trade_columns(fields, keep)


def rejects_from_parsed(parsed: DataFrame, id_col: str = "seq_no") -> DataFrame:
    """Dropped records of :func:`parse_trade_records` output, with the reason and raw text."""
    reason = (F.when(F.col("msg").isNull(), F.lit("unparseable"))
              .when(F.col("msg.tradeId").isNull(), F.lit("missing_tradeid")))
    return (parsed.select(id_col, reason.alias("reason"), "raw")
            .filter(F.col("reason").isNotNull()))


def valid_trades(records: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and the eight fields of records whose payload has a tradeId.

    The payload is parsed once per record (see :func:`select_where`).
    """
    msg = trade_message(json_texts(decode_payload(payload)))
    kept = select_where(records, keep, msg, "msg", lambda m: m["tradeId"].isNotNull())
    return kept.select(*keep, *[F.col("msg").getField(n).alias(n) for n in TRADE_FIELDS])


def trade_rows(records: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """The trade table rows of a batch or stream of records."""
    return derive_trade_columns(valid_trades(records, payload, keep), keep)


def rejected_trades(records: DataFrame, payload: str = "data", id_col: str = "seq_no") -> DataFrame:
    """Records the trade transform drops, with the reason and the raw text."""
    return rejects_from_parsed(parse_trade_records(records, payload, (id_col,)), id_col)


def total_value(quantity: Column, price: Column) -> Column:
    """Sum of quantity x price over a group, exact until it is rounded to ten places at the end.

    A product of two decimals with ten places needs twenty, more than one
    decimal has room for.  Whole parts and fractions are therefore multiplied
    and summed apart.  A row where either is NULL, or whose product has over 28
    digits before the point and so fits no result, adds nothing; a sum to which
    nothing adds is NULL.
    """
    whole = lambda x: F.floor(x).cast("decimal(20,0)")
    part = lambda x: (x - F.floor(x)).cast("decimal(10,10)")
    large = F.try_multiply(whole(quantity), whole(price)).try_cast("decimal(28,0)")
    mixed = (whole(quantity) * part(price)).cast("decimal(38,10)") + (part(quantity) * whole(price)).cast("decimal(38,10)")
    fits = large.isNotNull()
    small = F.try_sum(F.when(fits, part(quantity) * part(price))).cast("decimal(32,20)")
    return F.try_add(F.try_sum(large).try_cast("decimal(38,10)"),
                     F.try_add(F.try_sum(F.when(fits, mixed)).try_cast("decimal(28,10)"), small).cast("decimal(38,10)"))


def hourly_notional(trades: DataFrame) -> DataFrame:
    """Trades and notional value per symbol and UTC event hour.

    Notional is the sum of quantity x price read as decimal numbers; a row
    where either is not numeric adds nothing.  The aggregate is computed
    partially before the shuffle, so a hot symbol costs one row per task.
    """
    hour_text = F.concat(F.substring("trade_datetime", 1, 13), F.lit(":00:00Z"))
    return (trades.filter(F.col("trade_datetime").isNotNull())
            .select("symbol", "trade_datetime", lenient_decimal("quantity").alias("q"), lenient_decimal("price").alias("p"))
            .groupBy("symbol", F.to_timestamp(hour_text, "yyyy-MM-dd HH:mm:ssX").alias("trade_hour"))
            .agg(F.count(F.lit(1)).alias("trades"), total_value(F.col("q"), F.col("p")).try_cast("decimal(38,6)").alias("notional")))


def first_deliveries(trades: DataFrame, sequence: str = "seq_no") -> DataFrame:
    """One row per tradeid, the one with the lowest sequence number, so that replays count once."""
    rest = [c for c in trades.columns if c != "tradeid"]
    first = trades.groupBy("tradeid").agg(F.min_by(F.struct(*rest), sequence).alias("row"))
    return first.select("tradeid", "row.*")


def priced_trades(trades: DataFrame, sequence: str = "seq_no") -> DataFrame:
    """Every trade once, if it has an event time and its quantity ``q`` and price ``p`` are numbers."""
    return (first_deliveries(trades, sequence)
            .select(sequence, "tradeid", "symbol", "trade_datetime",
                    F.to_date(F.substring("trade_datetime", 1, 10)).alias("trade_date"),
                    lenient_decimal("quantity").alias("q"), lenient_decimal("price").alias("p"))
            .where("trade_date IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL"))


def daily_bars(trades: DataFrame, sequence: str = "seq_no") -> DataFrame:
    """Open, high, low, close, volume and average price per symbol and UTC event day.

    ``trades`` are trade rows with a sequence number.  Late trades count on
    their own day.  Trades without an event time, or whose quantity or price is
    not a number, don't count.  Open and close are the prices of the first and
    last trade by event time, then sequence number; they are found by partial
    aggregates, so a day's trades are never sorted or gathered.
    """
    valid = priced_trades(trades, sequence).withColumn("at", F.struct("trade_datetime", sequence))
    money = lambda value: value.cast("decimal(38,10)")
    bars = valid.groupBy("symbol", "trade_date").agg(
        money(F.min_by("p", "at")).alias("open"), money(F.max("p")).alias("high"), money(F.min("p")).alias("low"),
        money(F.max_by("p", "at")).alias("close"), money(F.sum("q")).alias("volume"),
        total_value(F.col("q"), F.col("p")).alias("value"), F.count(F.lit(1)).alias("trades"))
    average = F.when(F.col("volume") != 0, F.col("value").cast("double") / F.col("volume").cast("double"))
    return bars.select("symbol", "trade_date", "open", "high", "low", "close", "volume", average.alias("vwap"), "trades")


TRADE_COLUMNS = TRADE_TABLE.names
