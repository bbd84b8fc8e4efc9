"""Source option mapping and table-name patterns (no live stream services are needed)."""

import json
import os

import pytest

from tidewater.schemas import TRADE_TABLE
from tidewater.session import new_workspace
from tidewater.sources.files import scan_announced
from tidewater.sources.full_load import FrameSource, full_load, like_pattern
from tidewater.sources.streams import capture_stream, kafka_options, kinesis_endpoint, kinesis_options
from tidewater.streaming.writer import ensure_loaded_table
from tidewater.tables.ddl import create_if_not_exists


def test_kinesis_options_follow_the_region():
    opts = kinesis_options("trades", "eu-west-1", "trim_horizon", use_instance_profile=True)
    assert opts == {"streamName": "trades", "endpointUrl": "https://kinesis.eu-west-1.amazonaws.com",
                    "startingposition": "TRIM_HORIZON", "awsUseInstanceProfile": "true"}
    assert kinesis_options("t", "us-east-1")["startingposition"] == "LATEST"
    assert kinesis_endpoint("ap-south-1") == "https://kinesis.ap-south-1.amazonaws.com"
    with pytest.raises(ValueError):
        kinesis_options("t", "us-east-1", "AT_SEQUENCE")


def test_kafka_options():
    assert kafka_options("b1:9092,b2:9092", "orders", "earliest") == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "orders", "startingOffsets": "earliest"}
    assert kafka_options("b:9092", "t")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_options("b:9092", "t", "EARLIEST")


def test_like_pattern_is_exact_and_case_sensitive():
    assert like_pattern("%").match("ORDER_LINE")
    assert like_pattern("ORDER%").match("ORDER_LINE")
    assert not like_pattern("order%").match("ORDER_LINE")
    assert like_pattern("ORDER_LINE").match("ORDER_LINE") and not like_pattern("ORDER_LINE").match("ORDERXLINE")
    assert not like_pattern("ORDER").match("ORDER_LINE")
    assert like_pattern("a.b%").match("a.bc") and not like_pattern("a.b%").match("axbc")


def test_announced_files_are_found_however_their_path_is_written(spark):
    root = new_workspace(spark, "announced").root.replace("file:", "", 1)
    for folder, rows in (("a b", 2), ("plain", 3), ("c+d%é", 4)):
        spark.range(rows).coalesce(1).write.parquet(f"{root}/{folder}")
    paths = [(f"{root}/a b", 1), (f"file:{root}//plain", 2), (f"{root}/c+d%é", 1)]
    files = [(str(next(p for p in _parts(path))), n) for path, n in paths]
    assert scan_announced(spark, files).count() == 9
    repeated = scan_announced(spark, files, repeat=True).groupBy("file_path").count().collect()
    assert {r.file_path: r["count"] for r in repeated} == {files[0][0]: 2, files[1][0]: 6, files[2][0]: 4}


def test_file_systems_are_asked_once_for_all_plain_paths(spark, monkeypatch):
    from tidewater.sources import files
    asked, real = [], files.qualified
    monkeypatch.setattr(files, "qualified", lambda spark, path: asked.append(path) or real(spark, path))
    paths = [f"/data/part-{i}.parquet" for i in range(50)] + ["file:///data/x.parquet", "/data//y z"]
    places = files.readable_places(spark, paths)
    assert len(asked) == 3
    assert [files._without_host(p) for p in places] == [
        files._without_host(real(spark, p)[1].toUri().toString()) for p in paths]


def _parts(path):
    """Data files of a folder, each path written as the folder's is."""
    plain = path.replace("file:", "", 1)
    return (f"{path}/{name}" for name in os.listdir(plain) if name.startswith("part-"))


def test_a_capture_may_be_a_folder_named_like_a_file(spark):
    path = new_workspace(spark, "capture").path("records.parquet")
    spark.range(5).write.parquet(path)
    query = (capture_stream(spark, path).writeStream.format("memory").queryName("captured").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("captured").count() == 5


def test_ingest_refuses_a_table_that_a_replay_could_erase(spark):
    table = new_workspace(spark, "guard").table("trades")
    create_if_not_exists(spark, table, TRADE_TABLE)
    with pytest.raises(ValueError, match="load_id"):
        ensure_loaded_table(spark, table, TRADE_TABLE)


def test_full_load_writes_named_files_once(spark):
    root = new_workspace(spark, "load").path("landing")
    rows = spark.range(6).selectExpr("id", "timestamp_micros(1700000000123456 + id) AS at")
    source = FrameSource({("shop", "LINES"): rows, ("shop", "OTHER"): rows})
    copied, notices = full_load(spark, source, "shop", root, "LINE%", files_per_table=2)
    assert list(copied) == ["LINES"] and copied["LINES"].count() == 6
    assert {r[0].microsecond for r in copied["LINES"].select("at").collect()} == {123000}
    paths = [r[0] for r in notices.selectExpr("get_json_object(data, '$.filePath')").collect()]
    assert len(paths) == 2 and all("/shop/LINES/LOAD" in path for path in paths)
    with pytest.raises(Exception, match="already exists"):
        full_load(spark, source, "shop", root, "LINE%")


def test_small_announced_files_are_opened_by_the_tasks_and_large_ones_by_one_scan(spark, monkeypatch):
    from tidewater.sources import files
    root, scans, real = new_workspace(spark, "sizes").root.replace("file:", "", 1), [], files.scan_announced
    monkeypatch.setattr(files, "scan_announced", lambda spark, counts, *rest: scans.append(counts) or real(spark, counts, *rest))
    for folder, rows in (("a b", 2), ("plain", 3), ("c+d%é", 20_000)):
        spark.range(rows).selectExpr("id AS Id", "timestamp_micros(id) AS at", "uuid() AS text").coalesce(1).write.parquet(f"{root}/{folder}")
    paths = {folder: next(_parts(f"{root}/{folder}")) for folder in ("a b", "plain", "c+d%é")}
    # Made-up notices: one file twice, one message of another shape.
    data = [json.dumps({"filePath": "x:" + paths[folder]}) for folder in ("a b", "plain", "a b", "c+d%é")] + ["{}"]
    notices = spark.createDataFrame([(text.encode(),) for text in data], "data binary")

    def rows_by_file(**options):
        found = files.notified_file_scan(spark, notices, resolve=files.PathMap({"x:": ""}), **options)
        assert found.columns == ["file_path", "Id", "at", "text"]
        assert found.where("unix_micros(at) <> Id OR text IS NULL OR Id IS NULL").count() == 0
        return {row.file_path[2:]: row["count"] for row in found.groupBy("file_path").count().collect()}

    assert rows_by_file() == {paths["a b"]: 2, paths["plain"]: 3, paths["c+d%é"]: 20_000} and not scans
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 100_000)
    assert rows_by_file(repeat=True) == {paths["a b"]: 4, paths["plain"]: 3, paths["c+d%é"]: 20_000}
    assert scans == [[("x:" + paths["c+d%é"], 1)]]
