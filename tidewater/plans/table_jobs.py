"""Jobs that define, fill, read and describe tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.columns import filter_equals as point_lookup
from tidewater.operators.columns import limit_rows as first_rows
from tidewater.operators.columns import preview as sample_rows
from tidewater.plans.mutations import load_sample_table
from tidewater.schemas import CATEGORY_TABLE, SAMPLE_TABLE, TableDef
from tidewater.session import input_table, new_workspace
from tidewater.sources.relations import range_source as id_range
from tidewater.tables import ddl
from tidewater.tables.audit import file_column_stats as column_stats
from tidewater.tables.audit import partition_summary as summary_of_partitions
from tidewater.tables.writes import batch_append as append_by_name
from tidewater.tables.writes import insert_select as append_by_position
from tidewater.tables.writes import insert_values as append_values
from tidewater.tables.writes import table_scan as scan

TARGET_SIZE_PROPERTY = ddl.TARGET_SIZE_PROPERTY
DEFAULT_PROPERTIES = {"format": "parquet", TARGET_SIZE_PROPERTY: "536870912"}


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition of a new empty table with the sample columns, partitioned by (dt, hh)."""
    ws = new_workspace(spark, "create_table")
    table = ws.table("created")
    ddl.create_table(spark, table, SAMPLE_TABLE)
    return ddl.describe_columns(spark, table)


def create_if_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """An existing table holding the sample rows survives a create-if-absent with another definition."""
    ws = new_workspace(spark, "create_if_not_exists")
    table = load_sample_table(spark, data_dir, ws)
    other = TableDef((("id", "int"), ("note", "string")))
    ddl.create_if_not_exists(spark, table, other)
    ddl.create_if_not_exists(spark, table, other)
    return scan(spark, table)


def create_or_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table replaced by (id, data, category) partitioned by category, then loaded."""
    ws = new_workspace(spark, "create_or_replace")
    table = load_sample_table(spark, data_dir, ws)
    ddl.create_or_replace(spark, table, CATEGORY_TABLE)
    rows = input_table(spark, data_dir, "mutable_rows").select(
        "id", F.col("name").alias("data"), F.col("hh").alias("category"))
    append_by_name(rows, table)
    return scan(spark, table)


def create_with_properties(spark: SparkSession, data_dir: str,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Properties set on a table created at a chosen location."""
    ws = new_workspace(spark, "create_with_properties")
    props = dict(properties or DEFAULT_PROPERTIES)
    table = ws.table("with_properties")
    ddl.create_table(spark, table, SAMPLE_TABLE, location=ws.path("tables", "with_properties"),
                     properties=props)
    return ddl.table_properties(spark, table, list(props))


def create_from_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table created in one step from the sample rows."""
    ws = new_workspace(spark, "create_from_dataframe")
    table = ws.table("from_dataframe")
    ddl.create_from_dataframe(input_table(spark, data_dir, "mutable_rows"), table)
    return scan(spark, table)


def opaque_partition_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample rows stored under opaque text partitions and read back."""
    ws = new_workspace(spark, "opaque_partition_roundtrip")
    return scan(spark, load_sample_table(spark, data_dir, ws))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sample table read back, in no defined order."""
    ws = new_workspace(spark, "table_scan")
    return scan(spark, load_sample_table(spark, data_dir, ws))


def insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample table after two positional literal inserts."""
    ws = new_workspace(spark, "insert_values")
    table = load_sample_table(spark, data_dir, ws)
    append_values(spark, table, [(1, "First", "2021-11-28", "12")])
    append_values(spark, table, [(2, "Second", "2021-11-29", "12")])
    return scan(spark, table)


def insert_select(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """The sample table after appending one merge batch by position."""
    ws = new_workspace(spark, "insert_select")
    table = load_sample_table(spark, data_dir, ws)
    merges = input_table(spark, data_dir, "row_merges")
    query = merges.filter(F.col("batch_no") == batch_no).select(
        F.col("id").alias("a"), F.col("name").alias("b"), F.col("dt").alias("c"), F.col("hh").alias("d"))
    append_by_position(query, table)
    return scan(spark, table)


def batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample table after appending every merge row with its columns in another order."""
    ws = new_workspace(spark, "batch_append")
    table = load_sample_table(spark, data_dir, ws)
    append_by_name(input_table(spark, data_dir, "row_merges").select("hh", "dt", "name", "id"), table)
    return scan(spark, table)


def filter_equals(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Rows of the sample input whose id equals ``value``."""
    return point_lookup(input_table(spark, data_dir, "mutable_rows"), "id", value)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """At most ``n`` rows of the sample input."""
    return first_rows(input_table(spark, data_dir, "mutable_rows"), n)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Schema and ``n`` sample rows of the sample input; nothing is written."""
    return sample_rows(input_table(spark, data_dir, "mutable_rows"), n, show=False)


def range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 0 .. n-1 for n = the number of sample input rows."""
    n = input_table(spark, data_dir, "mutable_rows").count()
    return id_range(spark, 0, n)


def file_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file of the stored sample table: counts and bounds of id and name."""
    ws = new_workspace(spark, "file_column_stats")
    table = load_sample_table(spark, data_dir, ws)
    return column_stats(spark, table, ["id", "name"])


def truncated_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file, bounds of name cut to 16 characters with the upper bound rounded up."""
    ws = new_workspace(spark, "truncated_bounds")
    table = load_sample_table(spark, data_dir, ws)
    stats = column_stats(spark, table, ["name"], truncate=16, stored_bytes=False)
    return stats.select("file_path", "column_name", "record_count", "null_count", "lower", "upper")


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition column of the stored sample table: bounds, NULLs, partitions, rows, files."""
    ws = new_workspace(spark, "partition_summary")
    return summary_of_partitions(spark, load_sample_table(spark, data_dir, ws))


# Reference SQL (DuckDB): the sample rows as stored and read back.
SAMPLE_ROWS_SQL = "SELECT id, name, dt, hh FROM mutable_rows"

# Reference SQL (DuckDB): the sample rows plus the two literal inserts.
INSERT_VALUES_SQL = SAMPLE_ROWS_SQL + """
UNION ALL SELECT 1, 'First', '2021-11-28', '12' UNION ALL SELECT 2, 'Second', '2021-11-29', '12'"""

# Reference SQL (DuckDB): the sample rows plus merge batch 1 appended by position.
INSERT_SELECT_SQL = SAMPLE_ROWS_SQL + """
UNION ALL SELECT id, name, dt, hh FROM row_merges WHERE batch_no = 1"""

# Reference SQL (DuckDB): the sample rows plus every merge row appended by name.
BATCH_APPEND_SQL = SAMPLE_ROWS_SQL + """
UNION ALL SELECT id, name, dt, hh FROM row_merges"""

# Reference SQL (DuckDB): the replaced table's rows.
CREATE_OR_REPLACE_SQL = "SELECT id, name AS data, hh AS category FROM mutable_rows"

# Reference SQL (DuckDB): the point lookup of id 1.
FILTER_EQUALS_SQL = "SELECT id, name, dt, hh FROM mutable_rows WHERE id = 1"

# Reference SQL (DuckDB): ids 0 .. n-1 for n sample rows.
RANGE_SOURCE_SQL = "SELECT CAST(i AS BIGINT) AS id FROM range((SELECT COUNT(*) FROM mutable_rows)) t(i)"

# Reference SQL (DuckDB): the new table's definition.
CREATE_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'id', 'bigint', NULL), (2, 'name', 'string', NULL), (3, 'dt', 'string', 1),
                      (4, 'hh', 'string', 2)) AS d(position, column_name, data_type, partition_position)
"""

# Reference SQL (DuckDB): the properties the user set.
CREATE_WITH_PROPERTIES_SQL = """
SELECT * FROM (VALUES ('format', 'parquet'), ('write_target_data_file_size_bytes', '536870912'))
  AS p(property, value)
"""
