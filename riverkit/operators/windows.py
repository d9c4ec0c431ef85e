"""Time-window aggregations per key: tumbling and sliding, on event or processing time.

Windows are half-open ``[start, end)``. Results carry ``window_start`` and ``window_end``.
Every aggregate here (min, max, min_by, count) is combinable, so Spark aggregates partially
before the shuffle; a hot key spreads over its windows. Spark orders NaN above every number,
so ``min`` ignores NaN unless all values are NaN and ``max`` is NaN when any value is.
"""

from __future__ import annotations

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, functions as F

# Epoch milliseconds that fit a microsecond timestamp; outside it the window has no timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def micros(duration: float | int | timedelta) -> int:
    """A duration given in seconds (or as a timedelta) in whole microseconds."""
    if isinstance(duration, timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    return int(round(float(duration) * 1_000_000))


def _interval(us: int) -> str:
    return f"{us} microseconds"


def event_time_seconds(col: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null where no timestamp can hold it."""
    return F.when(col.between(-_MAX_MILLIS // 1000, _MAX_MILLIS // 1000), F.timestamp_seconds(col))


def event_time_millis(col: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null where no timestamp can hold it."""
    return F.when(F.abs(col) <= F.lit(_MAX_MILLIS), F.timestamp_millis(col))


def time_window(
    time: Column,
    size: float | int | timedelta,
    slide: float | int | timedelta | None = None,
    offset: float | int | timedelta = 0,
) -> Column:
    """``window`` struct for ``[s, s + size)`` with ``s`` congruent to ``offset`` modulo ``slide``.

    Spark requires ``|startTime| < slide``; an offset is reduced modulo the slide first, so an
    offset that is a multiple of the slide (like minus eight hours on a 5 s slide) shifts
    nothing.
    """
    size_us = micros(size)
    slide_us = size_us if slide is None else micros(slide)
    start_us = micros(offset) % slide_us
    return F.window(time, _interval(size_us), _interval(slide_us), _interval(start_us))


def window_aggregate(
    df: DataFrame,
    keys: list[str],
    time: Column,
    aggs: list[Column],
    size: float | int | timedelta,
    slide: float | int | timedelta | None = None,
    offset: float | int | timedelta = 0,
) -> DataFrame:
    """Group by ``keys`` and time window; returns ``(*keys, window_start, window_end, *aggs)``."""
    w = time_window(time, size, slide, offset).alias("__w")
    grouped = df.groupBy(*keys, w).agg(*aggs)
    agg_names = [c for c in grouped.columns if c not in (*keys, "__w")]
    return grouped.select(
        *keys,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *agg_names,
    )


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    time: Column,
    parts: list[Column],
    merged: list[Column],
    size: float | int | timedelta,
    slide: float | int | timedelta,
    offset: float | int | timedelta = 0,
) -> DataFrame:
    """``window_aggregate`` for windows that overlap: ``parts`` are aggregated over the stretches that
    windows share, and ``merged`` combines them per window. Only these results are repeated for each
    window, not the rows, so a task's hash table has an entry per stretch."""
    part = timedelta(microseconds=gcd(micros(size), micros(slide)))
    shared = df.groupBy(*keys, time_window(time, part, offset=offset)["start"].alias("__part")).agg(*parts)
    return window_aggregate(shared, keys, F.col("__part"), merged, size, slide, offset)


def _readings_event_time(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


def window_min(
    readings: DataFrame,
    size: float | int | timedelta,
    slide: float | int | timedelta | None = None,
    offset: float | int | timedelta = 0,
    time: Column | None = None,
) -> DataFrame:
    """Smallest temperature per sensor and window; ``time`` defaults to event time from
    ``timestamp`` seconds."""
    time = event_time_seconds(F.col("timestamp")) if time is None else time
    rows, lowest = _readings_event_time(readings), F.min("temperature").alias("min_temperature")
    if slide is None or readings.isStreaming:  # a stream keeps the state of one aggregation
        return window_aggregate(rows, ["id"], time, [lowest], size, slide, offset)
    merged = F.min("min_temperature").alias("min_temperature")
    return sliding_aggregate(rows, ["id"], time, [lowest], [merged], size, slide, offset)


def tumbling_min(readings: DataFrame, size: float = 10) -> DataFrame:
    return window_min(readings, size)


def sliding_min(readings: DataFrame, size: float = 10, slide: float = 5) -> DataFrame:
    return window_min(readings, size, slide)


def sliding_min_offset(
    readings: DataFrame, size: float = 15, slide: float = 5, offset: float = -8 * 3600
) -> DataFrame:
    return window_min(readings, size, slide, offset)


def processing_time_min(readings: DataFrame, size: float = 10, arrival: str = "received_at") -> DataFrame:
    """Tumbling minimum on processing time: ``arrival`` is when a reading was processed."""
    return window_min(readings, size, time=F.col(arrival))


def sliding_max(
    readings: DataFrame,
    size: float = 15,
    slide: float = 5,
    time: Column | None = None,
    order: str = "seq",
) -> DataFrame:
    """Per sensor and window: ``timestamp`` of the first-arrived reading (smallest ``order``)
    and the largest temperature. ``time`` defaults to event time; pass the arrival column
    for processing time."""
    time = event_time_seconds(F.col("timestamp")) if time is None else time
    rows = _readings_event_time(readings)
    found = [F.min_by("timestamp", order).alias("timestamp"), F.max("temperature").alias("max_temperature")]
    if readings.isStreaming:
        return window_aggregate(rows, ["id"], time, found, size, slide)
    merged = [F.min_by("timestamp", "__first").alias("timestamp"), F.max("max_temperature").alias("max_temperature")]
    return sliding_aggregate(rows, ["id"], time, [F.min(order).alias("__first"), *found], merged, size, slide)


def tumbling_min_by(
    events: DataFrame,
    size_ms: int = 5000,
    key: str = "key",
    time_ms: str = "ts_ms",
    order: str = "line_id",
) -> DataFrame:
    """Per key and tumbling window of epoch milliseconds, the event with the smallest time,
    the first-arrived (smallest ``order``) among equal times: ``(key, window_start,
    window_end, order, time_ms)``."""
    start = F.try_subtract(F.col(time_ms), F.pmod(F.col(time_ms), F.lit(size_ms)))
    best = F.min(F.struct(F.col(time_ms).alias("t"), F.col(order).alias("o"))).alias("__best")
    grouped = events.groupBy(key, start.alias("__start")).agg(best)
    return grouped.select(
        key,
        event_time_millis(F.col("__start")).alias("window_start"),
        event_time_millis(F.try_add(F.col("__start"), F.lit(size_ms))).alias("window_end"),
        F.col("__best.o").alias(order),
        F.col("__best.t").alias(time_ms),
    )
