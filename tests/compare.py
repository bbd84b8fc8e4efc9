"""Multiset comparison of Spark results with DuckDB SQL over the input tables."""

import collections
import datetime
import decimal

import duckdb

INPUTS = ["trade_records", "order_envelopes", "order_topic", "change_file_rows", "file_notices", "line_source",
          "mutable_rows", "row_merges", "row_upserts"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, tuple) or hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    return v


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_multiset(spark_df, data_dir, sql):
    a = collections.Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    b = collections.Counter(tuple(_norm(x) for x in r) for r in duckdb_rows(data_dir, sql))
    return a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
