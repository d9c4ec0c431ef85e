"""Event time, watermarks and late data, judged record by record in arrival order.

The watermark after a record is the largest event time among it and every earlier record,
minus a bound. A record is late for a window when that window's end minus one millisecond is
at or below the watermark after the *previous* record. Late records are left out of that
window silently. End of input closes every window.

The running maximum is global (over all keys), so it runs as an ordered scan over ranges of
the arrival column with no key: each range is one task, and only one summary row per range
crosses to the combine step (:mod:`riverkit.plans.ordered`).

Streaming jobs use Spark's own watermark instead, which judges a micro-batch by the
watermark of the batch before it (see :mod:`riverkit.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverkit.operators.windows import event_time_millis, event_time_seconds, micros
from riverkit.plans import OrderRanges, RunningMax, order_ranges, ordered_scan

# Without a key, whole ranges go to one task each, which sorts their rows.
ROWS_PER_RANGE = 1 << 18


def watermark_ranges(df: DataFrame, order: str) -> OrderRanges:
    """Ranges of the arrival column for running maxima over all keys: more of them for a longer table,
    so that none gets too long for a task."""
    return order_ranges(df, order, rows_per_bucket=ROWS_PER_RANGE)


def with_running_max(
    df: DataFrame, order: str, time: Column, ranges: OrderRanges | None = None, newest: int | None = None,
) -> DataFrame:
    """Add ``__max_upto`` and ``__max_before``: the largest ``time`` up to and before each row.
    ``newest`` is the largest time of rows that came before all of ``df``, such as earlier
    micro-batches."""
    if ranges is None:
        ranges = watermark_ranges(df, order)
    scanned = ordered_scan(
        df.withColumn("__time", time), [], [order], ranges,
        [RunningMax("__max_upto", F.col("__time")), RunningMax("__max_before", F.col("__time"), inclusive=False)],
    ).drop("__time")
    if newest is None:
        return scanned
    return scanned.withColumns({x: F.greatest(x, F.lit(newest)) for x in ("__max_upto", "__max_before")})


def reading_watermarks(
    readings: DataFrame, bound: float = 1.0, order: str = "seq", ranges: OrderRanges | None = None,
) -> DataFrame:
    """``(seq, id, event_time, watermark)``: event time from epoch seconds and the watermark
    trailing the largest event time so far by ``bound`` seconds (6 s for the hand-written
    assigner, 0 for input assumed in order)."""
    scanned = with_running_max(readings.select(order, "id", "timestamp"), order, F.col("timestamp"), ranges)
    bound_us = micros(bound)
    return scanned.select(
        order, "id",
        F.timestamp_seconds("timestamp").alias("event_time"),
        F.timestamp_micros(F.col("__max_upto") * F.lit(1_000_000) - F.lit(bound_us)).alias("watermark"),
    )


def watermark_trace(
    events: DataFrame,
    bound_ms: int = 5000,
    order: str = "line_id",
    time_ms: str = "ts_ms",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """``(line_id, key, ts_ms, watermark)``: the running maximum of ``ts_ms`` (starting at 0)
    minus ``bound_ms``, per parsed event in arrival order."""
    scanned = with_running_max(events, order, F.col(time_ms), ranges)
    return scanned.select(
        order, "key", time_ms,
        (F.greatest(F.col("__max_upto"), F.lit(0)) - F.lit(bound_ms)).alias("watermark"),
    )


def keyed_event_lateness(
    events: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 5000,
    order: str = "line_id",
    time_ms: str = "ts_ms",
    ranges: OrderRanges | None = None,
    newest: int | None = None,
) -> DataFrame:
    """Parsed keyed events with ``late``: their tumbling window had closed on arrival."""
    scanned = with_running_max(events, order, F.col(time_ms), ranges, newest)
    prev_wm = F.greatest(F.col("__max_before"), F.lit(0)) - F.lit(bound_ms)
    start = F.try_subtract(F.col(time_ms), F.pmod(F.col(time_ms), F.lit(size_ms)))
    end = F.try_add(start, F.lit(size_ms))
    late = F.coalesce(F.col("__max_before").isNotNull() & (end - F.lit(1) <= prev_wm), F.lit(False))
    return scanned.select(*events.columns, late.alias("late"), start.alias("__start")).drop("__max_upto")


def drop_late(
    events: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 5000,
    order: str = "line_id",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """The events a tumbling event-time window drops silently: ``(line_id, key, ts_ms, window_start)``."""
    flagged = keyed_event_lateness(events, size_ms, bound_ms, order, ranges=ranges)
    return flagged.where("late").select(
        order, "key", "ts_ms", event_time_millis(F.col("__start")).alias("window_start")
    )


def keep_on_time(
    events: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 5000,
    order: str = "line_id",
    ranges: OrderRanges | None = None,
    newest: int | None = None,
) -> DataFrame:
    """The events a tumbling event-time window keeps."""
    flagged = keyed_event_lateness(events, size_ms, bound_ms, order, ranges=ranges, newest=newest)
    return flagged.where(~F.col("late")).select(*events.columns)


def late_readings(
    readings: DataFrame, size: int = 15, slide: int = 5, bound: float = 1.0, order: str = "seq",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """Readings with at least one sliding window already closed on arrival:
    ``(seq, id, timestamp, closed_windows)``."""
    scanned = with_running_max(readings.select(order, "id", "timestamp"), order, F.col("timestamp"), ranges)
    closed = _closed_window_count(F.col("timestamp"), F.col("__max_before"), size, slide, bound)
    return scanned.select(order, "id", "timestamp", closed.alias("closed_windows")).where("closed_windows > 0")


def _closed_window_count(ts: Column, max_before: Column, size: int, slide: int, bound: float) -> Column:
    """How many of the sliding windows holding ``ts`` end at or before the previous watermark
    (plus one millisecond); closed windows are always the earliest ones."""
    count = -(-size // slide)
    first_start = ts - F.pmod(ts, F.lit(slide))
    prev_wm_ms = max_before.cast("double") * F.lit(1000) - F.lit(micros(bound) // 1000)
    total = F.lit(0)
    for k in range(count):
        start = first_start - F.lit(k * slide)
        holds = ts - start < F.lit(size)
        closed = (start.cast("double") + F.lit(size)) * F.lit(1000) - F.lit(1) <= prev_wm_ms
        total = total + F.when(holds & F.coalesce(closed, F.lit(False)), 1).otherwise(0)
    return total.cast("int")


def late_share_per_sensor(
    readings: DataFrame, size: int = 15, slide: int = 5, bound: float = 1.0, order: str = "seq",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """Per sensor: readings, how many were late for at least one window, and the share."""
    scanned = with_running_max(readings.select(order, "id", "timestamp"), order, F.col("timestamp"), ranges)
    closed = _closed_window_count(F.col("timestamp"), F.col("__max_before"), size, slide, bound)
    return scanned.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(closed > 0).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("readings"))


def on_time_panes(
    readings: DataFrame, size: int = 15, slide: int = 5, bound: float = 1.0, order: str = "seq",
    ranges: OrderRanges | None = None, newest: int | None = None, late_too: bool = False,
) -> DataFrame:
    """Smallest temperatures per sensor and sliding window, ``(id, window_start_s, min_temperature)``,
    over the readings each window kept on arrival. With ``late_too``, windows that kept none are there as
    well, and ``full_min`` is the smallest temperature of all readings.

    Readings with equal windows are aggregated before they are repeated for each window. Those with
    a null temperature move the watermark but are not aggregated; nor are times whose windows no
    timestamp can hold.
    """
    ts, count = F.col("timestamp"), -(-size // slide)
    scanned = with_running_max(readings.select(order, "id", "timestamp", "temperature"), order, ts, ranges, newest)
    held = scanned.where(event_time_seconds(ts).isNotNull() & F.col("temperature").isNotNull())
    last_start = ts - F.pmod(ts, F.lit(slide))
    # The earliest window holds only the first part of a slide, unless the size is a multiple of it.
    windows = F.when(ts - last_start < size - (count - 1) * slide, count).otherwise(count - 1)
    kept = windows - _closed_window_count(ts, F.col("__max_before"), size, slide, bound)
    panes = held.groupBy("id", last_start.alias("last_start"), kept.alias("kept"), windows.alias("all")).agg(
        F.min("temperature").alias("least")
    )
    many = F.col("all" if late_too else "kept")
    start = (F.col("last_start") - F.col("back") * slide).alias("window_start_s")
    published = F.min(F.when(F.col("back") < F.col("kept"), F.col("least"))).alias("min_temperature")
    return panes.where(many > 0).select("*", F.explode(F.sequence(F.lit(0), many - 1)).alias("back")).groupBy(
        "id", start
    ).agg(published, *[F.min("least").alias("full_min")] * late_too)


def window_times(windows: DataFrame, size: int, start: str = "window_start_s") -> DataFrame:
    """Windows with timestamps in place of epoch seconds. Those that no timestamp can hold are left out."""
    first, last = event_time_seconds(F.col(start)), event_time_seconds(F.col(start) + F.lit(size))
    rest = [x for x in windows.columns if x not in ("id", start)]
    return windows.where(first.isNotNull() & last.isNotNull()).select(
        "id", first.alias("window_start"), last.alias("window_end"), *rest
    )


def on_time_window_min(
    readings: DataFrame, size: int = 15, slide: int = 5, bound: float = 1.0, order: str = "seq",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """Sliding-window minimum per sensor over the readings each window kept on arrival."""
    return window_times(on_time_panes(readings, size, slide, bound, order, ranges), size)
