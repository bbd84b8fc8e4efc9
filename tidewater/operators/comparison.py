"""Comparing tables: differences of whole rows, and of two copies by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def net_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Rows that ``added`` has more often than ``removed`` ('insert') or less often ('delete').

    Both are multisets over the same columns; NULL equals NULL and text is
    compared exactly.  ``copies`` is the difference.  Counts are combined before
    the shuffle, so a row repeated very often costs one row per task.
    """
    signed = removed.withColumn("_sign", F.lit(-1)).unionByName(added.withColumn("_sign", F.lit(1)))
    counts = signed.groupBy(*removed.columns).agg(F.sum("_sign").alias("_more")).where("_more != 0")
    return counts.select(*removed.columns, F.when(F.col("_more") > 0, "insert").otherwise("delete").alias("change"),
                         F.abs("_more").alias("copies"))


def compare_copies(left: DataFrame, right: DataFrame, key: str, columns: dict[str, Callable[[Column], Column]],
                   sides: tuple[str, str]) -> DataFrame:
    """Keys that only one copy has, or whose rows differ, with the names of the differing columns.

    ``columns`` maps each compared column to a function that brings a value of
    either copy to a common type.  ``sides`` names the copies in ``status``;
    NULL equals only NULL.  Keys are unique in each copy and never NULL.
    """
    def side(copy: DataFrame) -> DataFrame:
        return copy.select(F.col(key).cast("bigint").alias(key),
                           F.struct(*[bring(F.col(name)).alias(name) for name, bring in columns.items()]).alias("row"))

    both = side(left).withColumnRenamed("row", "_left").join(side(right).withColumnRenamed("row", "_right"), key, "full")
    unequal = F.concat_ws(",", *[F.when(~F.col(f"_left.{name}").eqNullSafe(F.col(f"_right.{name}")), name)
                                 for name in columns])
    status = (F.when(F.col("_right").isNull(), f"{sides[0]}_only").when(F.col("_left").isNull(), f"{sides[1]}_only")
              .when(unequal != "", "different"))
    return (both.select(key, status.alias("status"), F.when(status == "different", unequal).alias("differing"))
            .where(F.col("status").isNotNull()))
