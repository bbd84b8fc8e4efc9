"""Table statements, literal and generated rows, and plain column operators."""

from decimal import Decimal

import pytest

from tidewater.operators.columns import drop_columns, limit_rows, lowercase_columns, preview
from tidewater.schemas import TRADE_TABLE
from tidewater.session import new_workspace
from tidewater.sources.relations import inline_rows, range_source
from tidewater.tables.ddl import create_from_dataframe, create_if_not_exists, create_or_replace, partition_columns
from tidewater.tables.writes import insert_select


def test_column_operators(spark):
    rows = spark.createDataFrame([(1, "I", None), (2, "U", "x")], "LINE_ID int, Op string, note string")
    lower = lowercase_columns(rows)
    assert lower.columns == ["line_id", "op", "note"]
    assert [tuple(r) for r in drop_columns(lower, "op", "absent").orderBy("line_id").collect()] == [(1, None), (2, "x")]
    assert limit_rows(rows, 1).count() == 1 and limit_rows(rows, 0).count() == 0 and limit_rows(rows, 9).count() == 2
    with pytest.raises(ValueError):
        limit_rows(rows, -1)


def test_preview_shows_the_schema_and_returns_rows(spark, capsys):
    sample = preview(spark.range(5), 3)
    assert sample.count() == 3 and "id: long" in capsys.readouterr().out


def test_generated_and_literal_rows(spark):
    assert [r.id for r in range_source(spark, 3, 6).orderBy("id").collect()] == [3, 4, 5]
    assert range_source(spark, 3, 3).count() == 0
    rows = inline_rows(spark, [(1, "1.5"), (2, None)], "id bigint, price decimal(38,10)")
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "decimal(38,10)"]
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [(1, Decimal("1.5")), (2, None)]


def test_create_keep_and_replace_a_table(spark):
    table = new_workspace(spark, "statements").table("t")
    create_from_dataframe(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, part string"), table, ("part",))
    assert partition_columns(spark, table) == ["part"]
    assert create_if_not_exists(spark, table, TRADE_TABLE) is False
    # By position: the aliases say otherwise, and the int widens.
    insert_select(spark.createDataFrame([(3, "c")], "part int, id string"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    create_or_replace(spark, table, TRADE_TABLE)
    assert spark.table(table).count() == 0 and set(spark.table(table).columns) == set(TRADE_TABLE.names)
