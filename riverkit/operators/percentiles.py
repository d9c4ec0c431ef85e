"""Exact percentiles per group, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from riverkit.plans import small

# A 64-bit number is found in steps of 12 binary digits, so that a step has 4,096 counts for each
# group, and the first one 65,536.
_SHIFTS = (48, 36, 24, 12, 0)


def exact_percentile(rows: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """Per group of ``keys``, the smallest value that at least ``percent`` % of the group's values
    don't exceed, as ``value``. Values are whole numbers; nulls are left out.

    Equal values are counted first. Then each step counts the values by their next digits, among
    those that share the digits found so far, and keeps the digits at which the rank is reached.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("__value")).agg(
        F.count("*").alias("__n")
    ).checkpoint()
    rank = F.expr(f"(sum(__n) * {int(percent)} + 99) div 100")
    none = F.lit(0).cast("long")
    found = counts.groupBy(*keys).agg(rank.alias("__rank")).withColumns({"__digits": none, "__below": none})
    before = 64
    for shift in _SHIFTS:
        left, right = counts.alias("c"), small(found.checkpoint()).alias("f")
        same = [F.col(f"c.{x}").eqNullSafe(F.col(f"f.{x}")) for x in keys]
        if before < 64:
            same.append(F.shiftright("c.__value", before) == F.col("f.__digits"))
        digits = F.shiftright("c.__value", shift)
        parts = left.join(right, same).groupBy(
            *[F.col(f"c.{x}") for x in keys], "__rank", "__below", digits.alias("__digits")
        ).agg(F.sum("__n").alias("__n"))
        upto = F.col("__below") + F.sum("__n").over(Window.partitionBy(*keys).orderBy("__digits"))
        found = parts.withColumn("__upto", upto).where(
            (F.col("__upto") >= F.col("__rank")) & (F.col("__upto") - F.col("__n") < F.col("__rank"))
        ).select(*keys, "__rank", "__digits", (F.col("__upto") - F.col("__n")).alias("__below"))
        before = shift
    return found.select(*keys, F.col("__digits").alias(value))
