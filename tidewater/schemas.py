"""Message and table schemas, each declared once."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Fields of a trade message, with the exact case used in the JSON payload.
TRADE_FIELDS = ["tradeId", "symbol", "quantity", "price", "timestamp",
                "description", "traderName", "traderFirm"]

# Fields of an order-line row image, with the exact case used in the payload.
ORDER_LINE_FIELDS = ["LINE_ID", "LINE_NUMBER", "ORDER_ID", "PRODUCT_ID", "QUANTITY",
                     "UNIT_PRICE", "DISCOUNT", "SUPPLY_COST", "TAX", "ORDER_DATE"]
ORDER_LINE_INT_FIELDS = ["LINE_ID", "LINE_NUMBER", "ORDER_ID", "PRODUCT_ID", "QUANTITY"]
ORDER_LINE_MONEY_FIELDS = ["UNIT_PRICE", "DISCOUNT", "SUPPLY_COST", "TAX"]

MONEY = T.DecimalType(38, 10)

TRADE_MESSAGE = T.StructType([T.StructField(n, T.StringType()) for n in TRADE_FIELDS])

ORDER_LINE_IMAGE = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ORDER_LINE_INT_FIELDS]
    + [T.StructField(n, MONEY) for n in ORDER_LINE_MONEY_FIELDS]
    + [T.StructField("ORDER_DATE", T.DateType())])

ENVELOPE = T.StructType([
    T.StructField("data", ORDER_LINE_IMAGE),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

# Metadata keys of a change-event envelope.
METADATA_KEYS = ["timestamp", "record-type", "operation", "partition-key-type",
                 "schema-name", "table-name", "transaction-id"]


@dataclass(frozen=True)
class TableDef:
    """Ordered columns (name, SQL type) and identity partition columns."""

    columns: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)

    def with_columns(self, extra: list[tuple[str, str]], partition_extra: tuple[str, ...] = ()) -> "TableDef":
        return TableDef(tuple(list(self.columns) + extra), self.partition_by + partition_extra,
                        dict(self.properties))

    @classmethod
    def from_struct(cls, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> "TableDef":
        return cls(tuple((f.name, f.dataType.simpleString()) for f in schema.fields), tuple(partition_by))


TRADE_TABLE = TableDef(
    columns=tuple((n, "string") for n in [
        "tradeid", "symbol", "quantity", "price", "timestamp", "description", "tradername",
        "traderfirm", "record_key", "trade_datetime", "day", "hour"]),
    partition_by=("day", "hour"))

ORDER_LINE_TABLE = TableDef(
    columns=(("line_id", "int"), ("line_number", "int"), ("order_id", "int"),
             ("product_id", "int"), ("quantity", "int"), ("unit_price", "decimal(38,10)"),
             ("discount", "decimal(38,10)"), ("supply_cost", "decimal(38,10)"),
             ("tax", "decimal(38,10)"), ("order_date", "date"), ("record_key", "string"),
             ("year", "string"), ("month", "string"), ("record_partition_key", "string")),
    partition_by=("year", "month"))

ORDER_LINE_STATE_COLUMNS = [n for n, _ in ORDER_LINE_TABLE.columns[:10]]

SAMPLE_TABLE = TableDef(
    columns=(("id", "bigint"), ("name", "string"), ("dt", "string"), ("hh", "string")),
    partition_by=("dt", "hh"))

CATEGORY_TABLE = TableDef(
    columns=(("id", "bigint"), ("data", "string"), ("category", "string")),
    partition_by=("category",))
