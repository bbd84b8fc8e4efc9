"""Column functions against plain-Python models, on small made-up rows including odd ones."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.payload import (decode_payload, envelope_row_image, flat_row_image, json_object, json_texts,
                                         pick_field, trade_message)
from tidewater.functions.values import (cast_date, day_hour, epoch_to_datetime, lenient_add, plain_double_text,
                                        record_key)
from tidewater.schemas import TRADE_FIELDS
from tidewater.tables.audit import truncate_lower, truncate_upper
from tidewater.session import allow_repeated_keys

# Made-up trade payloads, valid and broken, for parsing tests.
PAYLOADS = [
    '{"tradeId": "1", "symbol": "ABC", "quantity": "10", "price": "1.5", "timestamp": 1771553642}',
    '{"tradeId": "2", "symbol": "abc ", "quantity": 7, "price": 12.25, "timestamp": 1771592373.5}',
    '{"TradeId": "3", "symbol": "X"}',
    '{"tradeId": null, "symbol": "X"}',
    '{"tradeId": "4", "timestamp": "2026-02-20T00:21:40Z", "extra": {"a": 1}}',
    '{"tradeId": "5", "description": "caf\\u00e9 \\"quoted\\"", "traderName": "DESK  "}',
    '{"tradeId": "6", "symbol": "DUJ", "price": "31',
    '',
    '[{"tradeId": "7"}]',
    '"just text"',
    'null',
    '  {"tradeId": "8", "timestamp": "1771559987"}  ',
    '{"tradeId": "9", "quantity": true, "price": [1, 2]}',
    '{"tradeId": 10, "quantity": 1e3, "price": 130.0, "timestamp": 1771553642.0, "description": "at \\"9.0\\", {12.50}"}',
    '{"tradeId":-0.50,"description":"' + 'long \\n 1.0 ' * 20000 + '","price":12.50}',
    '{"tradeId": "11", "price": 01.0}',
    '{"tradeId": "12", 7.0: "x"}',
    '{"tradeId": "13", "symbol": "A", "symbol": "B", "price": 1.0, "price": 2.0}',
    '{"tradeId": "14"} {"tradeId": "15"}',
    '{"tradeId": "16"}, {"tradeId": "17"}',
    '{"tradeId": "18"}] [',
    '{"tradeId": "19", "description": [1.50, {"a": 2.0, "b": "3.0 \\" x"}, null], "price": 12.50}',
    '{"tradeId": "20\x01", "price": 1}',
    '{"tradeId": 1234567890123456789, "quantity": -0, "price": 123456789012345678901234567890123456789012, "timestamp": -5}',
    '{"tradeId": 21, "quantity": [-0, 7], "price": [3,\t2.50], "timestamp" :\n1e2, "description": "a, 1.50"}',
]


def _written(value):
    """JSON text of a value whose numbers are kept as ("raw", text)."""
    if isinstance(value, tuple):
        return value[1]
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{_written(inner)}" for key, inner in value.items()) + "}"
    return json.dumps(value)


def _python_trade(payload):
    try:
        obj = json.loads(payload, parse_float=lambda x: ("raw", x), parse_int=lambda x: ("raw", x))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name in TRADE_FIELDS:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif isinstance(v, tuple):
            out.append(v[1])
        elif isinstance(v, str):
            out.append(v)
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        else:
            out.append(_written(v))
    return tuple(out)


def test_trade_message_matches_python_json(spark):
    allow_repeated_keys(spark)
    df = spark.createDataFrame([(i, p.encode("utf-8")) for i, p in enumerate(PAYLOADS)], "i int, data binary")
    got = {r.i: (tuple(r.m) if r.m is not None else None)
           for r in df.select("i", trade_message(json_texts(decode_payload("data"))).alias("m")).collect()}
    for i, p in enumerate(PAYLOADS):
        expected = _python_trade(p)
        assert got[i] == expected, (p, got[i], expected)


def test_decode_payload_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(1, b"ok"), (2, b""), (3, None), (4, b"\xffa")], "i int, data binary")
    got = {r.i: r.t for r in df.select("i", decode_payload("data").alias("t")).collect()}
    assert got == {1: "ok", 2: "", 3: None, 4: "�a"}


def _python_datetime(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    secs = int(text)
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**10, 10**11).map(str),
                          st.sampled_from(["1771592373.5", " 1", "", "abc", "2026-02-20T00:00:00Z", "+5", "-0"]),
                          st.none()), min_size=1, max_size=30))
def test_epoch_text_matches_python(spark, texts):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        day, hour = day_hour("t")
        rows = df.select("i", epoch_to_datetime("t").alias("d"), day.alias("day"), hour.alias("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        expected = _python_datetime(texts[r.i])
        if expected is not None and not (1 <= int(expected[:4]) <= 9999):
            continue
        assert r.d == expected, texts[r.i]
        if expected is None:
            assert r.day is None and r.hour is None
        else:
            assert r.day == str(int(expected[8:10])) and r.hour == str(int(expected[11:13]))


def _python_number(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def test_lenient_add_matches_python(spark):
    pairs = [("7.5", "1"), (" 42 ", "1"), ("abc", "1"), (None, "1"), ("", "1"), ("1e3", "2"), ("1d", "1"),
             ("NaN", "1"), ("-.5", "+1"), ("12", "09")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", lenient_add("a", "b").alias("r")).collect()
    for r in rows:
        x, y = _python_number(r.a), _python_number(r.b)
        assert r.r == (None if x is None or y is None else x + y), (r.a, r.b)


def test_plain_double_text(spark):
    df = spark.createDataFrame([(43.0,), (8.5,), (1e10,), (1e-5,), (None,), (-2.25,)], "x double")
    got = [r.t for r in df.select(plain_double_text("x").alias("t")).collect()]
    assert got == ["43.0", "8.5", "10000000000.0", "0.00001", None, "-2.25"]


def test_record_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (3, None)], "a int, b int")
    assert [r.k for r in df.select(record_key("a", "b").alias("k")).collect()] == ["1#2", None, None]


def test_cast_date_uses_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-03-01 02:30:00 UTC' AS ts, '2026-02-30' AS bad, '2026-02-03' AS ok")
        row = df.select(cast_date("ts", df.schema["ts"].dataType).alias("d"),
                        cast_date("bad", df.schema["bad"].dataType).alias("b"),
                        cast_date("ok", df.schema["ok"].dataType).alias("o")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2026, 3, 1) and row.b is None and row.o == dt.date(2026, 2, 3)


# Made-up order-line payloads exercising typing rules.
IMAGES = [
    '{"data": {"LINE_ID": 5, "LINE_NUMBER": "2", "ORDER_ID": 5.0, "PRODUCT_ID": 3000000000, "QUANTITY": 7,'
    ' "UNIT_PRICE": 0.00000000005, "DISCOUNT": -0.00000000005, "SUPPLY_COST": "36.5", "TAX": 36,'
    ' "ORDER_DATE": "2026-02-30"}, "metadata": {"transaction-id": 12345678901234, "operation": "update"}}',
    '{"data": {"LINE_ID": 6, "UNIT_PRICE": 1.123456789012345, "ORDER_DATE": "2026-03-05"}}',
    '{"metadata": {"record-type": "control"}}',
    '{"LINE_ID": 1, "ORDER_DATE": "2024-08-18"}',
]


def test_envelope_typing(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(IMAGES)], "i int, t string")
    rows = {r.i: r.img for r in df.select("i", envelope_row_image(json_object("t")).alias("img")).collect()}
    first = rows[0]
    assert first.LINE_ID == 5 and first.LINE_NUMBER is None and first.ORDER_ID is None
    assert first.PRODUCT_ID is None and first.QUANTITY == 7
    assert first.UNIT_PRICE == Decimal("0.0000000001") and first.DISCOUNT == Decimal("-0.0000000001")
    assert first.SUPPLY_COST is None and first.TAX == Decimal("36") and first.ORDER_DATE is None
    exact = Decimal("1.123456789012345").quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    assert rows[1].UNIT_PRICE == exact and rows[1].ORDER_DATE == dt.date(2026, 3, 5)
    assert rows[2] is None and rows[3] is None
    flat = df.select(flat_row_image(json_object("t")).alias("img")).collect()[3].img
    assert flat.LINE_ID == 1 and flat.ORDER_DATE == dt.date(2024, 8, 18)


def test_pick_field_is_exact_case(spark):
    df = spark.createDataFrame([('{"filePath": "s3://b/x.parquet"}',), ('{"FilePath": "y"}',), ('{"filePath": null}',),
                                ('{"filePath": "s3://b/',)], "t string")
    got = [r.p for r in df.select(pick_field(json_object("t"), "filePath").alias("p")).collect()]
    assert got == ["s3://b/x.parquet", None, None, None]


def test_truncated_bounds(spark):
    df = spark.createDataFrame([("First Rec From Athena",), ("short",), ("exactly sixteen!",), (None,),
                                ("ééééééééééééééééé",)], "s string")
    rows = df.select(truncate_lower(F.col("s")).alias("lo"), truncate_upper(F.col("s")).alias("hi")).collect()
    assert (rows[0].lo, rows[0].hi) == ("First Rec From A", "First Rec From B")
    assert (rows[1].lo, rows[1].hi) == ("short", "short")
    assert rows[2].hi == "exactly sixteen!"
    assert rows[3].lo is None and rows[3].hi is None
    assert rows[4].hi == "é" * 15 + "ê"
