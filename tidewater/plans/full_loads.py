"""Full load of the source order-line table into announced Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import input_table, new_workspace
from tidewater.sources.full_load import FrameSource
from tidewater.sources.full_load import full_load as copy_tables

SOURCE_SCHEMA = "shopdb"
SOURCE_TABLE = "ORDER_LINE"


def full_load(spark: SparkSession, data_dir: str, pattern: str = "%") -> DataFrame:
    """Rows copied from shopdb.ORDER_LINE (the ``line_source`` input) to its load folder; none if ``pattern`` does not match."""
    ws = new_workspace(spark, "full_load")
    lines = input_table(spark, data_dir, "line_source")
    source = FrameSource({(SOURCE_SCHEMA, SOURCE_TABLE): lines})
    copied, _ = copy_tables(spark, source, SOURCE_SCHEMA, ws.path("landing"), pattern)
    return copied.get(SOURCE_TABLE, lines.limit(0))


# Reference SQL (DuckDB): the source rows with timestamps truncated to milliseconds.
FULL_LOAD_SQL = """
SELECT LINE_ID, LINE_NUMBER, ORDER_ID, PRODUCT_ID, QUANTITY, UNIT_PRICE, DISCOUNT, SUPPLY_COST, TAX,
       date_trunc('millisecond', ORDER_DATE) AS ORDER_DATE
FROM line_source
"""
