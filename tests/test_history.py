"""Jobs on history, copies and totals against their reference SQL, on the small tables and the odd ones."""

import json

import pytest
from tidewater.operators.comparison import compare_copies
from tidewater.operators.trades import hourly_notional
from tidewater.operators.prices import off_price_trades
from tidewater.plans import trades


# Made-up change events: (line, order, month, quantity, operation, second of the day).
BATCHES = [
    [(1, 7, "2026-01-05", 2, "load", 0), (2, 7, "2026-01-05", 3, "load", 0), (3, 8, "2026-02-01", None, "load", 0)],
    [(1, 7, "2026-02-09", 2, "update", 9), (2, 7, "2026-01-05", 5, "update", 9), (4, 9, None, 1, "insert", 9)],
    [(2, 7, "2026-01-05", 9, "update", 5), (3, 8, "2026-02-01", 4, "delete", 20)],  # a late update changes nothing
    [(2, 7, "2026-03-01", 5, "update", 30), (3, 8, "2026-02-01", 1, "insert", 31)],
]


def _payload(line, order, date, quantity, operation, second):
    return json.dumps({
        "data": {"LINE_ID": line, "ORDER_ID": order, "QUANTITY": quantity, "UNIT_PRICE": 1.5, "ORDER_DATE": date},
        "metadata": {"record-type": "data", "operation": operation, "timestamp": f"2026-04-01T00:00:{second:02d}.000000Z",
                     "transaction-id": second}}).encode()


def _model(batches):
    lines = {}
    for row in (row for batch in batches for row in batch):
        if row[0] not in lines or row[5] > lines[row[0]][5]:
            lines[row[0]] = row
    months = {}
    for row in lines.values():
        if row[4] != "delete":
            months.setdefault((row[2][:4], str(int(row[2][5:7]))) if row[2] else (None, None), []).append(row)
    total = lambda values: sum(values) if values else None
    return {month: (len(rows), len({row[1] for row in rows}), total([row[3] for row in rows if row[3] is not None]),
                    total([row[3] * 1.5 for row in rows if row[3] is not None])) for month, rows in months.items()}


def test_every_status_of_a_comparison(spark):
    left = spark.createDataFrame([(1, 1.5, "x"), (2, 1.5, None), (3, 2.0, "y"), (4, 2.0, None)], "id long, price double, note string")
    right = spark.createDataFrame([(1, "1.50", "x"), (2, "1.6", "n"), (4, "2", None), (5, "1", "z")], "id int, price string, note string")
    bring = {"price": lambda value: value.cast("decimal(10,2)"), "note": lambda value: value}
    found = {tuple(row) for row in compare_copies(left, right, "id", bring, ("old", "new")).collect()}
    assert found == {(2, "different", "price,note"), (3, "old_only", None), (5, "new_only", None)}


def test_notional_is_rounded_once_and_survives_huge_numbers(spark):
    rows = [("A", "0.0000004", "1")] * 10 + [("B", "9" * 19, "9" * 19), ("B", "2", "3.5")] + [("C", "-1.5", "2.25"), ("C", "x", "1")]
    trades_ = spark.createDataFrame([(*row, "2026-03-01 10:00:00") for row in rows],
                                    "symbol string, quantity string, price string, trade_datetime string")
    found = {r.symbol: str(r.notional) for r in hourly_notional(trades_).collect()}
    assert found == {"A": "0.000004", "B": "7.000000", "C": "-3.375000"}


@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_prices_are_judged_across_blocks_and_hours(spark, block_rows):
    """Made-up trades of one symbol over several hours, one in nine a typing error, each delivered twice."""
    prices = [str(1000 + n if n % 9 == 5 else 10 + n % 4) for n in range(60)]
    rows = [(n + copy * 100, str(n), "S", "1", price, f"2026-03-01 {10 + n // 25}:00:{n % 25:02d}")
            for copy in (0, 1) for n, price in enumerate(prices)]
    trades_ = spark.createDataFrame(rows, "seq_no long, tradeid string, symbol string, quantity string, price string, trade_datetime string")
    wanted = {n for n in range(3, 60) for middle in [sorted(int(price) for price in prices[n - 3:n])[1]]
              if int(prices[n]) > 10 * middle or 10 * int(prices[n]) < middle}
    assert {row.seq_no for row in off_price_trades(trades_, before=3, block_rows=block_rows).collect()} == wanted
