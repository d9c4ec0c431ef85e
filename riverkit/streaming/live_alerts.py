"""Jump and rise alerts on a live stream.

Each micro-batch runs the ordered scans of :mod:`riverkit.operators.alerts`, which spread a hot
sensor over many tasks, from the last row that earlier batches left for each sensor. Alerts are the
same for any cut of the stream, and after any restart from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverkit.operators import alerts
from riverkit.plans import order_ranges
from riverkit.streaming.carried import CarriedRows


class JumpAlerts:
    """Alerts on temperatures that move by more than ``threshold``, written under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str, order: str = "line_id", threshold: float = 10.0) -> None:
        self.spark, self.order, self.threshold = spark, order, threshold
        self.out = f"{run_dir}/jumps"
        self.last = CarriedRows(spark, f"{run_dir}/last", "id string, temperature double", ["id"])

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Take in readings that follow those of all earlier batches."""
        present = readings.where("temperature is not null").select("id", self.order, "temperature")
        ranges = order_ranges(present, self.order).from_one_before()
        seen = self.last.before(batch_id).join(present.select("id"), "id", "left_semi")
        # A sensor's last temperature stands before its first reading here, and only seeds.
        rows = present.unionByName(seen.withColumn(self.order, F.lit(ranges.origin)))
        alerts.temperature_jumps(rows, self.threshold, order=self.order, ranges=ranges).write.mode("overwrite").parquet(
            f"{self.out}/batch_id={batch_id}"
        )
        self.last.update(batch_id, present.groupBy("id").agg(F.max_by("temperature", self.order).alias("temperature")))

    def result(self) -> DataFrame:
        schema = f"{self.order} long, id string, prev_temperature double, temperature double"
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(self.out).drop("batch_id")


class RiseAlerts:
    """Alerts on temperatures that rise and don't fall for ``hold_seconds`` of processing time.

    A sensor's timer lives on across batches: a later fall before its time cancels it, and it fires
    once the sensor's clock has passed it.
    """

    def __init__(self, spark: SparkSession, run_dir: str, order: str = "seq", hold_seconds: float = 1.0) -> None:
        self.spark, self.order, self.hold = spark, order, int(round(hold_seconds * 1_000_000))
        self.out = f"{run_dir}/rises"
        self.last = CarriedRows(
            spark, f"{run_dir}/sensors", "id string, temperature double, clock long, deadline long", ["id"]
        )

    def add(self, readings: DataFrame, batch_id: int, arrival: Column) -> None:
        """Take in readings that follow those of all earlier batches. ``arrival`` is the time at
        which each was processed."""
        present = readings.where("temperature is not null").select(
            "id", self.order, "temperature", F.unix_micros(arrival).alias("clock")
        )
        earlier = self.last.before(batch_id).join(present.select("id"), "id", "left_semi")
        timers = alerts.rise_timers(
            present, self.hold, F.col("clock"), order=self.order, earlier=earlier
        ).checkpoint()
        clocks = earlier.select("id", F.lit(None).cast("double").alias("temperature"), "clock", F.lit(None).cast("long").alias("at"))
        now = present.select("id", "temperature", "clock", F.col(self.order).alias("at")).union(clocks).groupBy("id").agg(
            F.max_by("temperature", "at").alias("temperature"), F.max("clock").alias("clock")
        )
        waiting = timers.where("pending").select("id", F.col("fire_time").alias("deadline"))
        left = now.join(waiting, "id", "left").checkpoint()
        passed = F.col("deadline") < F.col("clock")
        fired = timers.where("not pending").select("id", "fire_time").union(left.where(passed).select("id", "deadline"))
        fired.write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")
        self.last.update(batch_id, left.withColumn("deadline", F.when(~passed, F.col("deadline"))))

    def result(self) -> DataFrame:
        """``(id, fire_time, message)`` of the timers that fired, with those of silent sensors that
        the clock has passed since: the newest arrival of any sensor."""
        fired = self.spark.read.schema("id string, fire_time long, batch_id long").parquet(self.out).drop("batch_id")
        left = self.last.before()
        now = left.agg(F.max("clock").alias("now"))
        silent = left.where("deadline is not null").join(F.broadcast(now), F.col("deadline") < F.col("now"))
        return fired.union(silent.select("id", "deadline")).select(
            "id", F.timestamp_micros("fire_time").alias("fire_time"), alerts.rising_message(F.col("id")).alias("message")
        )
