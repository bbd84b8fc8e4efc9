"""Creating, replacing and describing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import TableDef

DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return sql_string(str(value))


def create_table_sql(name: str, table: TableDef, provider: str = "parquet", if_not_exists: bool = False,
                     location: str | None = None, properties: dict[str, str] | None = None) -> str:
    """``CREATE TABLE`` text for a definition; the provider is a parameter."""
    parts = ["CREATE TABLE", "IF NOT EXISTS" if if_not_exists else "", name,
             f"({table.ddl_columns()})", f"USING {provider}"]
    if provider == "parquet":
        opts = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in DYNAMIC_OVERWRITE.items())
        parts.append(f"OPTIONS ({opts})")
    if table.partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in table.partition_by) + ")")
    if location:
        parts.append(f"LOCATION {sql_string(location)}")
    props = dict(table.properties)
    props.update(properties or {})
    if props:
        parts.append("TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}"
                                                   for k, v in props.items()) + ")")
    return " ".join(p for p in parts if p)


def create_table(spark: SparkSession, name: str, table: TableDef, provider: str = "parquet",
                 location: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Create an empty table; an existing name is an error."""
    spark.sql(create_table_sql(name, table, provider, False, location, properties))


def create_if_not_exists(spark: SparkSession, name: str, table: TableDef, provider: str = "parquet",
                         location: str | None = None) -> bool:
    """Create the table only if the name is free; returns True when it was created.

    An existing table is left alone, whatever its definition.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(create_table_sql(name, table, provider, True, location))
    return not existed


def create_or_replace(spark: SparkSession, name: str, table: TableDef, provider: str = "parquet") -> None:
    """Replace a table's definition and contents (an absent name is simply created).

    Parquet tables have no ``REPLACE``; the old table is dropped with its
    managed data first.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, table, provider)


def create_from_dataframe(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Create a table with a DataFrame's schema and rows in one step."""
    writer = df.writeTo(name).using("parquet").options(**DYNAMIC_OVERWRITE)
    if partition_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
    writer.create()


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name)]


_DEFINITION = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("partition_position", T.IntegerType())])


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: position, lower-case name, SQL type and partition position."""
    cols = spark.catalog.listColumns(name)
    parts = [c.name for c in cols if c.isPartition]
    rows = [(i + 1, c.name.lower(), c.dataType, parts.index(c.name) + 1 if c.isPartition else None)
            for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, _DEFINITION)


def table_properties(spark: SparkSession, name: str, keys: list[str]) -> DataFrame:
    """The named table properties as (property, value) text rows."""
    shown = spark.sql(f"SHOW TBLPROPERTIES {name}")
    return (shown.filter(F.col("key").isin(list(keys)))
            .select(F.col("key").alias("property"), F.col("value").alias("value")))


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else ""


def dynamic_overwrite_in_force(spark: SparkSession, name: str) -> bool:
    """True when an overwrite of ``name`` can replace only the partitions it writes."""
    opts = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(
        F.col("col_name") == "Storage Properties").collect()
    text = (opts[0]["data_type"] if opts else "") or ""
    if "partitionOverwriteMode=dynamic" in text.replace(" ", ""):
        return True
    return spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "dynamic"


TARGET_SIZE_PROPERTY = "write_target_data_file_size_bytes"


def target_file_size(spark: SparkSession, name: str, default: int) -> int:
    """The table's target data-file size property in bytes, or ``default``."""
    rows = table_properties(spark, name, [TARGET_SIZE_PROPERTY]).collect()
    return int(rows[0]["value"]) if rows else default
