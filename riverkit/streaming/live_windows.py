"""Event-time windows over raw lines on a live stream, exact for any cut into micro-batches.

Spark's own watermark judges a micro-batch by the watermark of an earlier one, so which lines are
late depends on how the stream was cut. Here the newest event time and the open windows are carried
from batch to batch (:mod:`riverkit.streaming.carried`), so that each line is judged by the lines
before it, as in one pass over all of them. Windows leave the state once the watermark has passed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverkit.operators import eventtime, parsing
from riverkit.operators.windows import event_time_millis
from riverkit.streaming.carried import CarriedRows

NEWEST = "newest"


class WindowStore:
    """Open windows, windows that have closed, and the newest event time, under ``run_dir``.

    ``merge`` has one combinable aggregate for every column of ``schema`` after the ``keys``.
    """

    def __init__(self, spark: SparkSession, run_dir: str, schema: str, keys: list[str], merge: list[Column]) -> None:
        self.spark, self.schema, self.keys, self.merge = spark, schema, keys, merge
        self.closed = f"{run_dir}/closed"
        self.open = CarriedRows(spark, f"{run_dir}/open", schema, keys)
        self.times = CarriedRows(spark, f"{run_dir}/times", "name string, value long", ["name"])

    def newest(self, batch_id: int) -> int | None:
        """The newest event time of all earlier batches."""
        row = self.times.before(batch_id).where(F.col("name") == NEWEST).first()
        return None if row is None else row["value"]

    def add(self, batch_id: int, partial: DataFrame, end: Column, watermark: int | None, newest: int | None) -> None:
        """Merge a batch's windows into the open ones. Those whose ``end`` lies at or below the
        ``watermark`` take no more lines: they are written out and dropped from the state."""
        merged = self.open.before(batch_id).unionByName(partial).groupBy(*self.keys).agg(*self.merge).persist()
        try:
            over = F.lit(False) if watermark is None else end <= F.lit(watermark)
            merged.where(over).write.mode("overwrite").parquet(f"{self.closed}/batch_id={batch_id}")
            self.open.replace(batch_id, merged.where(~over))
        finally:
            merged.unpersist()
        if newest is not None:
            rows = self.spark.createDataFrame([(NEWEST, newest)], "name string, value long")
            self.times.replace(batch_id, rows)

    def windows(self) -> DataFrame:
        """All windows: closed ones, and open ones as the end of input would close them."""
        still_open = self.open.before()
        closed = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(self.closed)
        return closed.select(still_open.columns).union(still_open)


def newest_time(rows: DataFrame, column: str, before: int | None) -> int | None:
    found = rows.agg(F.max(column)).first()[0]
    return max((x for x in (before, found) if x is not None), default=None)


class SensorMinimum:
    """Smallest temperature per sensor over sliding windows, in epoch seconds. Late readings are
    left out of the windows that had closed before they arrived."""

    def __init__(self, spark: SparkSession, run_dir: str, size: int = 15, slide: int = 5, bound: int = 1) -> None:
        self.size, self.slide, self.bound = size, slide, bound
        self.store = WindowStore(
            spark, run_dir, "id string, window_start_s long, min_temperature double",
            ["id", "window_start_s"], [F.min("min_temperature").alias("min_temperature")],
        )

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Take in parsed readings with ``line_id``, which follow those of all earlier batches."""
        before = self.store.newest(batch_id)
        partial = eventtime.on_time_panes(
            readings, self.size, self.slide, self.bound, order="line_id", newest=before
        )
        newest = newest_time(readings, "timestamp", before)
        # In whole seconds, a window has closed when its end minus a millisecond is at the watermark.
        watermark = None if newest is None else newest - self.bound
        self.store.add(batch_id, partial, F.col("window_start_s").cast("decimal(20,0)") + self.size, watermark, newest)

    def result(self) -> DataFrame:
        return eventtime.window_times(self.store.windows(), self.size)


def _earliest_events(events: DataFrame, size_ms: int) -> DataFrame:
    """Per key and tumbling window, the event with the smallest time, the first line among equals."""
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))
    fits = event_time_millis(F.col("ts_ms")).isNotNull()
    return events.where(fits).groupBy("key", start.alias("start_ms")).agg(
        F.min(F.struct("ts_ms", "line_id")).alias("first")
    )


class EarliestEvent:
    """The earliest event per key and tumbling window, in epoch milliseconds.

    Lines are late by the lines before them (:meth:`add`) or, as in an engine that moves its
    watermark between batches only, by the arrival hours before theirs (:meth:`add_hours`).
    """

    def __init__(self, spark: SparkSession, run_dir: str, size_ms: int = 5000, bound_ms: int = 5000) -> None:
        self.size_ms, self.bound_ms = size_ms, bound_ms
        self.store = WindowStore(
            spark, run_dir, "key string, start_ms long, first struct<ts_ms:long,line_id:long>",
            ["key", "start_ms"], [F.min("first").alias("first")],
        )
        self.hours = CarriedRows(spark, f"{run_dir}/hours", "hour long, newest long", ["hour"])

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in parsed events, which follow those of all earlier batches."""
        before = self.store.newest(batch_id)
        kept = eventtime.keep_on_time(events, self.size_ms, self.bound_ms, newest=before)
        newest = newest_time(events, "ts_ms", before)
        watermark = None if newest is None else max(newest, 0) - self.bound_ms
        end = F.col("start_ms") + self.size_ms - 1
        self.store.add(batch_id, _earliest_events(kept, self.size_ms), end, watermark, newest)

    def add_hours(self, lines: DataFrame, batch_id: int, arrival: str = "received_at") -> None:
        """Take in raw lines, none of which arrived in an hour before the last one seen.

        A line is late if its window ended at or before the watermark of the arrival hour before
        its own: the newest time of all hours before that one, minus the bound, and never below 0.
        """
        hour = F.expr(f"unix_seconds({arrival}) div 3600")
        _, ts = parsing.keyed_event_fields(F.col("value"))
        seen = lines.groupBy(hour.alias("hour")).agg(F.max(ts).alias("newest"))
        merged = self.hours.before(batch_id).union(seen).groupBy("hour").agg(F.max("newest").alias("newest"))
        # One row per hour of the stream's life: small enough for the driver and for every task.
        known = sorted((x.hour, x.newest) for x in merged.collect())
        judged, newest, watermark = [], 0, 0
        for at, last in known:
            judged.append((at, watermark))
            watermark, newest = max(newest - self.bound_ms, 0), max(newest, last or 0)
        if not known:
            return
        watermarks = lines.sparkSession.createDataFrame(judged, "hour long, watermark long")
        events = parsing.parse_keyed_events(lines.withColumn("hour", hour), keep=["line_id", "hour"])
        end = F.try_add(F.col("ts_ms") - F.pmod("ts_ms", F.lit(self.size_ms)), F.lit(self.size_ms))
        on_time = events.where(event_time_millis(F.col("ts_ms")).isNotNull()).join(
            F.broadcast(watermarks), "hour"
        ).where(end > F.col("watermark"))
        # More lines of the last hour may follow, and they are judged like those before them.
        self.store.add(
            batch_id, _earliest_events(on_time, self.size_ms), F.col("start_ms") + self.size_ms, judged[-1][1], None
        )
        self.hours.replace(batch_id, lines.sparkSession.createDataFrame(known, "hour long, newest long"))

    def result(self) -> DataFrame:
        start, end = event_time_millis(F.col("start_ms")), event_time_millis(F.col("start_ms") + self.size_ms)
        return self.store.windows().where(start.isNotNull() & end.isNotNull()).select(
            "key", start.alias("window_start"), end.alias("window_end"), F.col("first.line_id"), F.col("first.ts_ms")
        )
