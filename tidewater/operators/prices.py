"""Finding trades whose price is far off the trades before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.trades import priced_trades


def numbered_within(rows: DataFrame, key: str, time: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_place``, their place from 0 among all rows of their ``key`` by ``order``.

    ``time`` is a coarse part of the order, such as the hour.  Rows are numbered
    within a key's hour, and the hours are added up from one row each, so the
    rows of a key that holds much of the table are never sorted in one task.
    """
    within = Window.partitionBy(key, time).orderBy(*order)
    near = rows.withColumn("_near", F.row_number().over(within))
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col(time).alias("_time")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = sizes.withColumn("_earlier", F.sum("_rows").over(Window.partitionBy("_key").orderBy("_time")) - F.col("_rows"))
    joined = near.join(earlier, F.col(key).eqNullSafe(F.col("_key")) & (F.col(time) == F.col("_time")))
    return joined.withColumn("_place", F.col("_earlier") + F.col("_near") - 1).drop("_near", "_key", "_time", "_rows", "_earlier")


def off_price_trades(trades: DataFrame, sequence: str = "seq_no", before: int = 21, factor: int = 10,
                     block_rows: int = 100_000) -> DataFrame:
    """Trades priced over ``factor`` times, or under a ``factor``-th of, the median of the ``before`` trades before them.

    Trades stand in the order of their event time, then sequence number, and
    replays count once.  ``before`` is odd, so the median is one of the prices.
    A symbol's first ``before`` trades aren't judged.

    A symbol's trades are judged in blocks of ``block_rows``.  The last trades of
    a block are also sent to the next one, where they only serve to judge others.
    """
    if before % 2 == 0 or not 0 < before <= block_rows:
        raise ValueError("the number of trades before must be odd and fit in a block")
    valid = priced_trades(trades, sequence).withColumn("_hour", F.substring("trade_datetime", 1, 13))
    placed = numbered_within(valid, "symbol", "_hour", ["trade_datetime", sequence])
    own = F.floor(F.col("_place") / block_rows)
    last = F.pmod("_place", F.lit(block_rows)) >= block_rows - before
    blocks = placed.withColumn("_own", own).withColumn(
        "_block", F.explode(F.when(last, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))))
    preceding = Window.partitionBy("symbol", "_block").orderBy("_place").rowsBetween(-before, -1)
    judged = blocks.withColumn("_prices", F.collect_list("p").over(preceding)).where(
        (F.col("_own") == F.col("_block")) & (F.size("_prices") == before))
    judged = judged.withColumn("expected", F.sort_array("_prices")[before // 2])
    times = F.lit(factor).cast("decimal(7,0)")
    money = lambda name: F.col(name).cast("decimal(38,10)")
    return (judged.where((F.col("p") > F.col("expected") * times) | (F.col("p") * times < F.col("expected")))
            .select(sequence, "tradeid", "symbol",
                    F.to_timestamp(F.concat("trade_datetime", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("trade_datetime"),
                    money("p").alias("price"), money("expected").alias("expected_price")))
