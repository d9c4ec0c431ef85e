"""Per-sensor alerts that depend on arrival order: temperature jumps and sustained rises.

They run as ordered scans that stay parallel under a hot sensor (:mod:`riverkit.plans.ordered`).
On a stream, each micro-batch runs the same scans from where the last one left every sensor
(:mod:`riverkit.streaming.live_alerts`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from riverkit.plans import OrderRanges, Previous, RunningMax, RunningSum, order_ranges, ordered_scan

# Alert text appended to the sensor id when a rise is sustained ("temperature rising",
# trailing blank included).
RISING_SUFFIX = "温度上升 "
# Largest 64-bit integer: a deadline no clock reaches.
_NEVER = (1 << 63) - 1


def is_jump(prev: Column, cur: Column, threshold: float) -> Column:
    """``|cur - prev| > threshold`` where any comparison involving NaN is false.

    Infinities compare as numbers; infinity minus infinity is NaN, hence no jump.
    """
    diff = cur - prev
    return F.coalesce(~F.isnan(diff) & (F.abs(diff) > F.lit(threshold)), F.lit(False))


def temperature_jumps(
    readings: DataFrame,
    threshold: float = 10.0,
    initial: float | None = None,
    key: str = "id",
    order: str = "seq",
    value: str = "temperature",
    ranges: OrderRanges | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Per ``key`` in ``order``, ``(order, key, prev_temperature, temperature, *carry)`` whenever the
    temperature moves strictly more than ``threshold`` from the key's previous reading.

    Readings without a temperature are left out and do not touch the state. Every reading,
    alerting or not (NaN included), becomes the next previous value. With ``initial=None`` a
    key's first reading only seeds; with a number, the unset previous value reads as it.
    """
    present = readings.where(F.col(value).isNotNull())
    if ranges is None:
        ranges = order_ranges(present, order)
    scanned = ordered_scan(
        present, [key], [order], ranges,
        [Previous("__prev", F.col(value)), Previous("__prev_order", F.col(order))],
    )
    seen = F.col("__prev_order").isNotNull()
    if initial is None:
        prev = F.col("__prev")
        alert = seen & is_jump(prev, F.col(value), threshold)
    else:
        prev = F.when(seen, F.col("__prev")).otherwise(F.lit(float(initial)))
        alert = is_jump(prev, F.col(value), threshold)
    return scanned.where(alert).select(
        order, key, prev.alias("prev_temperature"), F.col(value).alias("temperature"), *(carry or [])
    )


_TIMER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fire_time", T.LongType()),
    T.StructField("pending", T.BooleanType()),
])


def _fire_chains(hold: int):
    """Fold each (sensor, run) group's rises, sorted, into timers.

    A rise starts a timer at ``clock + hold`` unless one is pending; a later rise whose clock
    is past the pending deadline first fires it. The last timer of a run fires when the fall that
    ends the run comes after the deadline; if no fall ends it, the timer is still pending. Rows
    arrive sorted by (id, run, clock) in Arrow batches; only the current group's timer is held.
    """

    def fold(batches):
        group, deadline, end = None, None, None
        for pdf in batches:
            ids, times, pending = [], [], []
            for sid, run, clock, run_end in zip(
                pdf["id"].tolist(), pdf["run"].tolist(), pdf["clock"].tolist(), pdf["run_end"].tolist()
            ):
                if (sid, run) != group:
                    if deadline is not None and end > deadline:
                        ids.append(group[0])
                        times.append(deadline)
                        pending.append(end == _NEVER)
                    group, deadline, end = (sid, run), None, run_end
                if deadline is None:
                    deadline = clock + hold
                elif clock > deadline:
                    ids.append(sid)
                    times.append(deadline)
                    pending.append(False)
                    deadline = clock + hold
            if ids:
                yield pd.DataFrame({"id": ids, "fire_time": times, "pending": pending})
        if deadline is not None and end > deadline:
            yield pd.DataFrame({"id": [group[0]], "fire_time": [deadline], "pending": [end == _NEVER]})

    return fold


def rise_timers(
    readings: DataFrame,
    hold: int = 1,
    clock: Column | None = None,
    key: str = "id",
    order: str = "seq",
    value: str = "temperature",
    ranges: OrderRanges | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Timers that no fall cancelled, ``(id, fire_time, pending)``: those that fired, and those that
    nothing after them has decided yet. The rules are those of :func:`rising_alerts`.

    ``earlier`` says how the readings before these left each sensor, in ``(key, value, clock,
    deadline)``: its last temperature, its clock, and its pending timer or null.

    Plan: an ordered scan gives each reading its clock and previous temperature. Only rises and
    falls go on; a second scan numbers each sensor's runs between falls, and each run's rises then
    fold independently, so a hot sensor spreads over many tasks by run. Both intermediate results
    are checkpointed, which writes them to the checkpoint folder once instead of recomputing
    them for each of their readers.
    """
    clock = F.col("timestamp") if clock is None else clock
    present = readings.where(F.col(value).isNotNull()).select(
        key, order, value, clock.cast("long").alias("__clock_in")
    )
    if ranges is None:
        ranges = order_ranges(present, order)
    first = F.lit(ranges.origin - 1)
    if earlier is not None:
        # A sensor's past is a reading before its first one.
        present = present.unionByName(earlier.select(key, first.alias(order), value, F.col("clock").alias("__clock_in")))
        ranges = ranges.from_one_before()
    scanned = ordered_scan(
        present, [key], [order], ranges,
        [
            RunningMax("clock", F.col("__clock_in")),
            Previous("__prev", F.col(value)),
            Previous("__prev_order", F.col(order)),
        ],
    )
    cur, prev = F.col(value), F.col("__prev")
    comparable = F.col("__prev_order").isNotNull() & ~F.isnan(cur) & ~F.isnan(prev)
    moves = scanned.select(
        key, order, "clock", (comparable & (cur > prev)).alias("rise"), (comparable & (cur < prev)).alias("fall"),
    ).where("rise or fall").checkpoint(eager=True)
    runs = ordered_scan(
        moves, [key], [order], ranges, [RunningSum("run", F.col("fall").cast("long"))]
    ).checkpoint(eager=True)
    # The fall that opens run k ends run k - 1.
    ends = runs.where("fall").select(
        key, (F.col("run") - F.lit(1)).alias("run"), F.col("clock").alias("run_end")
    )
    rises = runs.where("rise").select(key, "run", "clock")
    if earlier is not None:
        # A pending timer is one that a rise before the first fall has started.
        rises = rises.union(earlier.where("deadline is not null").select(
            key, F.lit(0).cast("long").alias("run"), (F.col("deadline") - F.lit(hold)).alias("clock")
        ))
    bounded = rises.join(ends, on=[key, "run"], how="left").select(
        F.col(key).alias("id"), "run", "clock", F.coalesce(F.col("run_end"), F.lit(_NEVER)).alias("run_end"),
    )
    return (
        bounded.repartition("id", "run")
        .sortWithinPartitions("id", "run", "clock")
        .mapInPandas(_fire_chains(int(hold)), _TIMER_SCHEMA)
    )


def rising_message(key: Column) -> Column:
    return F.concat(key, F.lit(RISING_SUFFIX))


def rising_alerts(
    readings: DataFrame,
    hold: int = 1,
    clock: Column | None = None,
    key: str = "id",
    order: str = "seq",
    value: str = "temperature",
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall within ``hold``.

    ``clock`` is an integer time column (default: ``timestamp`` in seconds); each sensor's
    clock is the largest value seen so far for it. Per sensor in ``order``: a pending timer
    whose time is strictly below the clock fires before a reading is handled; a rise with no
    pending timer sets one for clock + hold; a fall cancels; equal values and NaN do nothing;
    the first reading only seeds. Timers still pending at the end fire. Returns
    ``(id, fire_time, message)`` with ``fire_time`` in the clock's unit.
    """
    fired = rise_timers(readings, hold, clock, key, order, value, ranges)
    return fired.select(F.col("id").alias(key), "fire_time", rising_message(F.col("id")).alias("message"))


def rising_alerts_processing_time(
    readings: DataFrame, hold_seconds: float = 1.0, arrival: str = "received_at", **kwargs
) -> DataFrame:
    """:func:`rising_alerts` on processing time: ``arrival`` stands in for the wall clock.
    ``fire_time`` is returned as a timestamp."""
    out = rising_alerts(
        readings, hold=int(round(hold_seconds * 1_000_000)),
        clock=F.unix_micros(F.col(arrival)), **kwargs,
    )
    return out.withColumn("fire_time", F.timestamp_micros("fire_time"))


__all__ = [
    "RISING_SUFFIX", "is_jump", "rise_timers", "rising_alerts", "rising_alerts_processing_time",
    "rising_message", "temperature_jumps",
]
