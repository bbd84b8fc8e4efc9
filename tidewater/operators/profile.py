"""Which fields and types occur in JSON payloads, without a schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Object(list):
    """Members of a JSON object as (name, value) pairs, repeated names included."""


def _refuse(name: str):
    raise ValueError(name)


# Numbers stay text: their value doesn't matter here, and very long ones would be refused.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=len, parse_float=len, parse_constant=_refuse)


def _json_type(value) -> str:
    if isinstance(value, _Object):
        return "object"
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", int: "number", list: "array", type(None): "null"}[type(value)]


def payload_fields(payload: bytes | None) -> set[tuple[str, str]]:
    """Names and types of a payload's fields, and of the fields of objects directly inside it.

    Names are as sent, ``outer.inner`` for inner fields.  A payload that is not
    exactly one JSON object has the single field '' of type 'invalid'.
    """
    invalid = {("", "invalid")}
    try:
        message = _DECODER.decode((payload or b"").decode("utf-8", "replace"))
    except (ValueError, RecursionError):
        return invalid
    if not isinstance(message, _Object):
        return invalid
    found = {(name, _json_type(value)) for name, value in message}
    return found | {(f"{name}.{inner}", _json_type(below)) for name, value in message if isinstance(value, _Object)
                    for inner, below in value}


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feed, field and type in a batch the number of payloads, and their first and last arrival."""
    for batch in batches:
        found: dict[tuple[str, str, str], list[int]] = {}
        times = batch.column("arrival").to_pylist()
        for feed, payload, time in zip(batch.column("feed").to_pylist(), batch.column("payload").to_pylist(), times):
            for field, kind in payload_fields(payload):
                known = found.setdefault((feed, field, kind), [0, time, time])
                known[0] += 1
                known[1], known[2] = min(known[1], time), max(known[2], time)
        names = [[row[at].encode("utf-8", "replace").decode() for row in found] for at in range(3)]
        yield pa.RecordBatch.from_arrays(
            [*map(lambda column: pa.array(column, pa.string()), names),
             *(pa.array([row[at] for row in found.values()], pa.int64()) for at in range(3))],
            ["feed", "field", "json_type", "messages", "first", "last"])


def field_profile(records: DataFrame) -> DataFrame:
    """Payloads, first and last arrival per ``feed``, ``field`` and ``json_type``.

    ``records`` has ``feed``, ``payload`` (bytes) and ``arrival`` (a timestamp).
    Payloads are read by a JSON reader that reports repeated names, which
    Spark's own parsers drop; each batch is summed up before the shuffle.
    """
    timed = records.select("feed", "payload", F.unix_micros(F.col("arrival").cast("timestamp")).alias("arrival"))
    partial = timed.mapInArrow(_profile, "feed string, field string, json_type string, messages long, first long, last long")
    return (partial.groupBy("feed", "field", "json_type")
            .agg(F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_arrival"),
                 F.timestamp_micros(F.max("last")).alias("last_arrival")))
