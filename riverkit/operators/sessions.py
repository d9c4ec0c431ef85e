"""Sessions: periods of activity of a key, parted by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sessions(
    readings: DataFrame, gap: int = 60, key: str = "id", time: str = "timestamp", span: int = 3600
) -> DataFrame:
    """``(key, session_start, session_end, readings)`` with times as whole seconds. Readings of a key
    less than ``gap`` seconds apart share a session; without a time they are left out.

    Sessions are first found within ranges of ``span`` seconds, each of which is a group of its own,
    so that a busy key spreads over many tasks. Readings of one second are counted before that, which
    leaves at most ``span`` rows in a group. Only the first and last session of a range can
    go on in another one; these are joined up in a second step.
    """
    seconds = readings.where(F.col(time).isNotNull()).groupBy(key, F.col(time).alias("at")).agg(F.count("*").alias("n"))
    here = Window.partitionBy(key, "range").orderBy("at")
    found = seconds.withColumn("range", F.expr(f"at div {span}"))
    found = found.withColumn("begins", F.coalesce(_apart(F.col("at"), F.lag("at").over(here), gap), F.lit(True)))
    found = found.withColumn("number", F.count_if("begins").over(here)).groupBy(key, "range", "number").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.sum("n").alias("n")
    )
    last = F.max("number").over(Window.partitionBy(key, "range"))
    found = found.withColumn("edge", (F.col("number") == 1) | (F.col("number") == last))

    order = Window.partitionBy(key).orderBy("start")
    edges = found.where("edge")
    edges = edges.withColumn("begins", F.coalesce(_apart(F.col("start"), F.lag("end").over(order), gap), F.lit(True)))
    joined = edges.withColumn("number", F.count_if("begins").over(order)).groupBy(key, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )
    columns = [key, F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("readings")]
    return joined.select(columns).union(found.where("not edge").select(columns))


def _apart(later, earlier, gap: int):
    # As decimals, the distance of the smallest and the largest time fits.
    return later.cast("decimal(20,0)") - earlier.cast("decimal(20,0)") >= gap
