"""Every version of a row with its period of validity, from change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def counted_events(events: DataFrame, key: str, time: str, order: str, values: list[str]) -> DataFrame:
    """One event per key and time: the one with the greatest ``order`` (NULL lowest), then the greatest values."""
    packed = F.struct(F.col(order).alias("_order"), *values)
    best = events.groupBy(key, time).agg(F.max(packed).alias("_best"))
    return best.select(key, time, *[F.col(f"_best.{name}").alias(name) for name in values])


def validity_periods(events: DataFrame, key: str, time: str, ends: Column) -> DataFrame:
    """``events`` that start a version, with ``valid_from`` and ``valid_to``.

    Events are unique by key and time.  A version ends with the key's next
    event; one for which ``ends`` is true (a delete) starts none.  A missing
    time comes before all others.

    The next event is looked up within a day first, and then across days from
    one row per key and day, so that a key with very many events is spread over
    its days.
    """
    day = events.withColumn("_day", F.to_date(time))
    within = Window.partitionBy(key, "_day").orderBy(time)
    near = day.withColumn("_next", F.lead(time).over(within))
    days = day.groupBy(key, "_day").agg(F.min(time).alias("_first"))
    later = days.select(F.col(key).alias("_key"), F.col("_day").alias("_from_day"),
                        F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later")).where("_later IS NOT NULL")
    joined = near.join(later, (F.col(key) == F.col("_key")) & F.col("_day").eqNullSafe(F.col("_from_day")), "left")
    return (joined.where(~ends).withColumn("valid_from", F.col(time)).withColumn("valid_to", F.coalesce("_next", "_later"))
            .drop("_day", "_next", "_key", "_from_day", "_later", time))


def changed_values(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per value that differs between a version and the one it replaced, both shown as text.

    ``versions`` have ``valid_from`` and ``valid_to``.  A version replaced the one
    that ended when it began; a first version, or one after a deletion, replaced
    none.  Every version is sent to its start and its end, where the two meet, so
    the history is read and shuffled once and a key with many versions is spread
    over its moments.
    """
    values = F.struct(*[plain_text(name, versions.schema[name].dataType).alias(name) for name in columns])
    ends = F.array(F.struct(F.col("valid_from").alias("at"), values.alias("new"), F.lit(None).alias("old")),
                   F.struct(F.col("valid_to").alias("at"), F.lit(None).alias("new"), values.alias("old")))
    met = (versions.select(key, F.inline(ends)).where("at IS NOT NULL")
           .groupBy(key, "at").agg(F.max("new").alias("new"), F.max("old").alias("old"))
           .where("new IS NOT NULL AND old IS NOT NULL"))
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"old.{name}").alias("old_value"),
                               F.col(f"new.{name}").alias("new_value")) for name in columns])
    return (met.select(key, F.col("at").alias("changed_at"), F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def plain_text(name: str, kind: T.DataType) -> Column:
    """A value as text; decimals in plain notation without trailing zeros after the point."""
    if not isinstance(kind, T.DecimalType):
        return F.col(name).cast("string")
    if not kind.scale:
        return F.col(name).cast("string")
    # Decimals near 0 would be shown with an exponent.
    tiny = F.format_string(f"%.{kind.scale}f", F.col(name).cast("double"))
    digits = F.when(F.abs(name) < 0.00001, tiny).otherwise(F.col(name).cast("string"))
    return F.regexp_replace(digits, r"\.?0+$", "")


def daily_book(versions: DataFrame, group: str, quantity: str, price: str) -> DataFrame:
    """Lines, units and sales that each ``group`` has on the books at the end of every day that changed them.

    A version counts up on the day it starts and down on the day it ends.  These
    differences are summed per group and day before the running totals, which
    then sort one row per group and day.  A missing start lies before all days, so
    such a version is on the books from the group's first day on.
    """
    sign = F.col("sign")
    worth = F.col(quantity).cast("decimal(10,0)") * F.col(price).try_cast("decimal(27,10)")
    ends = F.array(F.struct(F.to_date("valid_from").alias("book_date"), F.lit(1).alias("sign")),
                   F.struct(F.to_date("valid_to").alias("book_date"), F.lit(-1).alias("sign")))
    moves = versions.select(group, F.col(quantity).cast("bigint").alias("units"), worth.alias("sales"),
                            F.inline(ends)).where("book_date IS NOT NULL OR sign = 1").groupBy(group, "book_date").agg(
        F.sum(sign).alias("lines"), F.sum(sign * F.col("units")).alias("units"),
        F.sum(F.when(F.col("units").isNotNull(), sign)).alias("unit_lines"),
        F.sum(F.when(sign > 0, F.col("sales")).otherwise(-F.col("sales"))).alias("sales"),
        F.sum(F.when(F.col("sales").isNotNull(), sign)).alias("sale_lines"))
    so_far = Window.partitionBy(group).orderBy("book_date")  # a missing day comes first
    total = lambda name: F.sum(name).over(so_far)
    return moves.select(
        group, "book_date", total("lines").alias("lines"),
        F.when(total("unit_lines") > 0, total("units")).alias("units"),
        F.when(total("sale_lines") > 0, total("sales")).cast("decimal(38,10)").alias("sales")).where("book_date IS NOT NULL")
