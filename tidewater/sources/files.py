"""Reading Parquet files, one by path or all those a batch of notices names."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.functions.payload import decode_payload, json_object, pick_field

# Up to this size, planning a file's read on its own costs more than reading it.
SMALL_FILE_BYTES = 4 << 20
FILES_PER_TASK = 250
_ROWS_PER_BATCH = 10_000

# Scheme and host, if any, and a path that is the same in a URI.
_PLAIN_PATH = re.compile(r"((?:[A-Za-z][A-Za-z0-9+.-]*:(?://[A-Za-z0-9_.:-]*)?)?)((?:/[A-Za-z0-9_=-][A-Za-z0-9_.=-]*)+)")


def qualified(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and the path with its scheme, as Hadoop objects."""
    plain = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = plain.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system, system.makeQualified(plain)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet file (or folder) with the schema stored in its footer."""
    return spark.read.parquet(path)


def announced_paths(notices: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and ``file_path`` of every notice naming a path.

    A notice is an object with the exactly-cased key ``filePath``; NULL,
    unreadable or differently shaped notices are skipped.
    """
    path = pick_field(json_object(decode_payload(payload)), "filePath")
    return notices.select(*keep, F.explode(F.filter(F.array(path), lambda p: p.isNotNull())).alias("file_path"))


class PathMap:
    """Maps announced paths to readable ones by replacing a prefix."""

    def __init__(self, prefixes: dict[str, str] | None = None):
        self.prefixes = dict(prefixes or {})

    def __call__(self, path: str) -> str:
        for src, dst in self.prefixes.items():
            if path.startswith(src):
                return dst + path[len(src):]
        return path


def _without_host(uri: str) -> str:
    """A local file's URI in one form, whether it was written with an empty host or without any."""
    return re.sub(r"^file:(//)?(?=/)", "", uri)


def readable_places(spark: SparkSession, paths: list[str]) -> list[str]:
    """Each path as a URI with its scheme, as Spark names the file that a row comes from.

    A file system is asked once for each scheme and host.  Only paths with
    unusual characters are asked for one by one.
    """
    roots: dict[str, str] = {}
    places = []
    for path in paths:
        plain = _PLAIN_PATH.fullmatch(path)
        if plain is None:
            places.append(qualified(spark, path)[1].toUri().toString())
            continue
        root, rest = plain.groups()
        if root not in roots:
            roots[root] = qualified(spark, root + "/")[1].toUri().toString().rstrip("/")
        places.append(roots[root] + rest)
    return places


def scan_announced(spark: SparkSession, counts: list[tuple[str, int]],
                   resolve: Callable[[str], str] | None = None, repeat: bool = False,
                   schema: T.StructType | None = None) -> DataFrame | None:
    """Read the files of ``(announced path, announcements)`` in one scan.

    Each distinct file is read once; the rows get ``file_path`` = the
    announced path.  With ``repeat`` a file's rows appear once per
    announcement.  Returns None when there is nothing to read.  A row whose
    file cannot be told fails the scan rather than being dropped.
    """
    if not counts:
        return None
    resolve = resolve or (lambda p: p)
    resolved = [resolve(p) for p, _ in counts]
    places = readable_places(spark, resolved)
    mapping = [(_without_host(place), p, int(n)) for place, (p, n) in zip(places, counts)]
    # Paths of one file may be written differently; it is read once.
    reader = spark.read.schema(schema) if schema is not None else spark.read
    data = reader.parquet(*sorted(dict(zip(places, resolved)).values()))
    names = spark.createDataFrame(mapping, "physical string, file_path string, announcements int")
    rows = data.withColumn("physical", F.regexp_replace("_metadata.file_path", r"^file:(//)?(?=/)", ""))
    unknown = F.raise_error(F.concat(F.lit("no notice names the file "), F.col("physical")))
    joined = (rows.join(names, "physical", "left")
              .withColumns({"file_path": F.coalesce("file_path", unknown.cast("string")),
                            "announcements": F.coalesce("announcements", unknown.cast("int"))}).drop("physical"))
    if repeat:
        joined = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("announcements"))))
        joined = joined.drop("_copy")
    return joined.select("file_path", *data.columns)


def _small_files_reader(schema: T.StructType, resolve: Callable[[str], str], repeat: bool):
    """A function for ``mapInArrow`` from (file_path, announcements) to the rows of those files."""
    wanted = to_arrow_schema(schema)

    def rows_of(path: str, announcements: int):
        import pyarrow as pa
        import pyarrow.parquet as pq
        with pq.ParquetFile(_without_host(resolve(path)), coerce_int96_timestamp_unit="us") as file:
            stored = {name.lower(): name for name in file.schema_arrow.names}
            found = [stored[name.lower()] for name in wanted.names if name.lower() in stored]
            table = file.read(columns=found, use_threads=False)
        columns = [table.column(stored[field.name.lower()]).cast(field.type) if field.name.lower() in stored
                   else pa.nulls(table.num_rows, field.type) for field in wanted]
        names = pa.repeat(pa.scalar(path), table.num_rows)
        return [pa.table([names, *columns], names=["file_path", *wanted.names])] * (announcements if repeat else 1)

    def read(batches):
        import pyarrow as pa
        waiting, rows = [], 0
        for batch in batches:
            for notice in batch.to_pylist():
                for table in rows_of(notice["file_path"], notice["announcements"]):
                    waiting.append(table)
                    rows += table.num_rows
                    if rows >= _ROWS_PER_BATCH:
                        yield from pa.concat_tables(waiting).combine_chunks().to_batches(_ROWS_PER_BATCH)
                        waiting, rows = [], 0
        if waiting:
            yield from pa.concat_tables(waiting).combine_chunks().to_batches(_ROWS_PER_BATCH)

    return read


def notified_file_scan(spark: SparkSession, notices: DataFrame, payload: str = "data",
                       resolve: Callable[[str], str] | None = None, repeat: bool = False) -> DataFrame | None:
    """All rows of the files one micro-batch of notices names, with ``file_path`` = the announced path.

    Each distinct path is read once; with ``repeat`` its rows appear once per
    announcement.  Small files on a mounted file system are opened by the
    tasks, many in each, so their number costs the driver nothing.  Large
    files, which several tasks can share, and those in other stores are read
    by one scan of Spark's, for which their paths reach the driver.
    ``resolve`` runs in the tasks.  Returns None when there is nothing to read.
    """
    resolve = resolve or (lambda path: path)
    mounted = ("file:", "/") if qualified(spark, "/")[1].toUri().getScheme() == "file" else ("file:",)

    def is_small(place):
        return place.startswith(mounted) and os.path.getsize(_without_host(place)) <= SMALL_FILE_BYTES

    paths = (announced_paths(notices, payload).groupBy("file_path").agg(F.count(F.lit(1)).alias("announcements")))
    placed = paths.withColumn("place", F.udf(lambda path: resolve(path), "string")("file_path"))
    placed = placed.withColumn("small", F.udf(is_small, "boolean")("place"))
    found = placed.agg(F.min("place").alias("first"), F.count_if("small").alias("small"), F.count_if(~F.col("small")).alias("others")).first()
    if found["first"] is None:
        return None
    schema = parquet_scan(spark, found["first"]).schema
    others = None
    if found["others"]:
        listed = [tuple(row) for row in placed.where(~F.col("small")).select("file_path", "announcements").collect()]
        others = scan_announced(spark, listed, resolve, repeat, schema)
        if not found["small"]:
            return others
        # By name, so that each path is read in exactly one of the two ways.
        paths = paths.join(spark.createDataFrame(listed, "file_path string, announcements bigint"), "file_path", "left_anti")
    tasks = max(min(found["small"], spark.sparkContext.defaultParallelism), math.ceil(found["small"] / FILES_PER_TASK))
    output = T.StructType([T.StructField("file_path", T.StringType()), *schema.fields])
    rows = paths.repartition(tasks).mapInArrow(_small_files_reader(schema, resolve, repeat), output)
    return rows if others is None else rows.unionByName(others)
