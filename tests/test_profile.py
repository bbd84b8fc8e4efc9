"""Field profiles of made-up payloads, and of the captured streams against a plain reading."""

import collections
import datetime as dt
import json

import duckdb
import pytest

from tidewater.operators.profile import payload_fields
from tidewater.plans.replicas import FEEDS, message_field_profile


@pytest.mark.parametrize("payload,found", [
    (b'{"a": 1, "A ": "x", "b": {"c": null, "d": {"e": 1}}, "f": [{"g": 1}], "h": true}',
     {("a", "number"), ("A ", "string"), ("b", "object"), ("b.c", "null"), ("b.d", "object"), ("f", "array"), ("h", "boolean")}),
    (b'{"a": 1, "a": "x", "b": {"c": 1.5, "c": [1]}}',
     {("a", "number"), ("a", "string"), ("b", "object"), ("b.c", "number"), ("b.c", "array")}),
    (b'{"\\u0061": 1e999}', {("a", "number")}),
    (b'{"a": ' + b"9" * 6000 + b"}", {("a", "number")}),
    (b"{}", set()),
    *[(broken, {("", "invalid")}) for broken in (None, b"", b" ", b"null", b"[{}]", b'"a"', b'{"a": 1', b'{"a": 1} x',
                                                 b'{"a": 1}{"b": 2}', b'{"a": NaN}', b"{'a': 1}", b"[" * 100_000)],
])
def test_fields_of_one_payload(payload, found):
    assert payload_fields(payload) == found


def test_profile_equals_a_plain_reading(spark, odd_dir):
    wanted = collections.defaultdict(list)
    for feed, (payload, arrival) in FEEDS.items():
        for data, time in duckdb.sql(f"SELECT {payload}, {arrival} FROM '{odd_dir}/{feed}.parquet'").fetchall():
            try:
                message = json.loads((data or b"").decode("utf-8", "replace"))
            except ValueError:
                message = None
            fields = {("", "invalid")}
            if isinstance(message, dict):
                kind = lambda value: {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
                fields = {(name, kind(value)) for name, value in message.items()}
                fields |= {(f"{name}.{inner}", kind(below)) for name, value in message.items() if isinstance(value, dict)
                           for inner, below in value.items()}
            for field in fields:
                wanted[feed, *field].append(time.replace(tzinfo=None))
    plain = lambda time: time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    found = {(r.feed, r.field, r.json_type): (r.messages, plain(r.first_arrival), plain(r.last_arrival))
             for r in message_field_profile(spark, odd_dir).collect()}
    assert found == {key: (len(times), min(times), max(times)) for key, times in wanted.items()}
