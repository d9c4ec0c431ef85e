"""Live streams against one pass over all rows in order, for several cuts with a restart after each."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from riverkit.jobs import sensors
from riverkit.session import work_path
from riverkit.sources.tables import LINES, READINGS
from riverkit.streaming import jobs as streams
from riverkit.streaming.carried import COMPACT_EVERY, CarriedRows
from tests.helpers import rows

START = dt.datetime(2026, 3, 2, 6)
SUFFIX = "温度上升 "


def arrivals(count, rng):
    """Arrival times that mostly rise, as two clocks may disagree."""
    at = START
    for _ in range(count):
        at += dt.timedelta(milliseconds=rng.choice([0, 10, 300, 900, 2500]))
        yield at - dt.timedelta(milliseconds=rng.choice([0, 0, 0, 400]))


def reading_lines(rng, count=240):
    """Made-up raw lines: late, repeated and broken ones among good ones."""
    lines, now = [], 1_772_431_200
    for k, at in enumerate(arrivals(count, rng)):
        now += rng.choice([0, 0, 1, 1, 2, 9])
        value = f"s{rng.randint(1, 4)}, {now - rng.choice([0, 0, 0, 3, 11, 40])}, {rng.choice([20.5, 21.0, 35.25, 'NaN', -3])}"
        lines.append((k * 3 + 1, at, rng.choice([value] * 9 + ["broken"])))
    return lines


def run_in_parts(spark, data, schema, cuts, job):
    """Land the rows part by part and run ``job(stream, run folder)`` to its end after each."""
    run_dir = work_path(spark, "live")
    bounds = [0, *cuts, len(data)]
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(data[a:b], schema).repartition(2).write.parquet(os.path.join(run_dir, "landing", str(k)))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(run_dir, "landing"))
        result = job(stream, run_dir)
    return result


def table_folder(spark, name, data, schema):
    folder = work_path(spark, "tables")
    spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("cuts", [[], [100], [1, 2, 120, 239]])
def test_sensor_windows_equal_one_pass(spark, cuts):
    data = reading_lines(random.Random(4))
    found, alerts = run_in_parts(spark, data, LINES, cuts, streams.sensor_windows)
    folder = table_folder(spark, "reading_lines", data, LINES)
    assert rows(found) == rows(sensors.sensor_window_minimum(spark, folder))
    parsed = [(s, t, v) for s, t, v in parsed_readings(data)]
    assert rows(alerts) == expected_rises(parsed)


def parsed_readings(lines):
    for _, at, value in lines:
        parts = value.split(",")
        if len(parts) == 3:
            yield parts[0].strip(), at, float(parts[2])


def expected_rises(readings, hold=dt.timedelta(seconds=1)):
    """A plain loop over readings ``(id, arrival, temperature)`` with one timer per sensor."""
    clock, last, timer, fired = {}, {}, {}, []
    for key, at, value in readings:
        clock[key] = max(clock.get(key, at), at)
        if key in timer and timer[key] < clock[key]:
            fired.append((key, timer.pop(key)))
        if key in last:
            if value > last[key] and key not in timer:
                timer[key] = clock[key] + hold
            elif value < last[key]:
                timer.pop(key, None)
        last[key] = value
    now = max(clock.values())
    fired += [(key, at) for key, at in timer.items() if at < now]
    return sorted((key, at, key + SUFFIX) for key, at in fired)


@pytest.mark.parametrize("cuts", [[], [30, 31, 90]])
def test_rising_alerts_equal_one_pass(spark, cuts, monkeypatch):
    rng = random.Random(9)
    data = [
        (k * 2, f"s{rng.randint(1, 5)}", 1, rng.choice([10.0, 11.0, 12.0, math.nan, None]), at)
        for k, at in enumerate(arrivals(160, rng))
    ]

    def job(stream, run_dir):
        monkeypatch.setattr(streams, "stream_table", lambda *_: stream)
        return streams.rising_alerts_stream(spark, "unused", run_dir)

    found = run_in_parts(spark, data, READINGS, cuts, job)
    want = expected_rises([(r[1], r[4], r[3]) for r in data if r[3] is not None])
    assert rows(found) == want and len(want) > 5


def event_lines(rng, count=200):
    lines, now, at = [], 1_772_431_200_000, START
    for k in range(count):
        at += dt.timedelta(minutes=rng.choice([0, 1, 2, 5]))
        now += rng.choice([0, 400, 3000, 60_000])
        late = rng.choice([0, 0, 0, 2000, 5500, 9000, 4_000_000])
        lines.append((k + 1, at, rng.choice([f"{rng.choice('ab')},{now - late}"] * 9 + ["a,", " a,5000"])))
    return lines


def parsed_events(lines):
    for line, at, value in lines:
        key, _, ms = value.partition(",")
        if ms:
            yield line, at, key, int(ms)


def earliest(kept):
    best = {}
    for line, key, ms in kept:
        start = ms - ms % 5000
        best[key, start] = min(best.get((key, start), (ms, line)), (ms, line))
    moment = dt.datetime(1970, 1, 1)
    return sorted(
        (key, moment + dt.timedelta(milliseconds=a), moment + dt.timedelta(milliseconds=a + 5000), line, ms)
        for (key, a), (ms, line) in best.items()
    )


@pytest.mark.parametrize("cuts", [[], [3, 77, 150]])
def test_earliest_events_judged_line_by_line(spark, cuts):
    data = event_lines(random.Random(1))
    kept, newest = [], None
    for line, _, key, ms in parsed_events(data):
        if newest is None or ms - ms % 5000 + 4999 > max(newest, 0) - 5000:
            kept.append((line, key, ms))
        newest = ms if newest is None else max(newest, ms)
    found = run_in_parts(spark, data, LINES, cuts, streams.earliest_events)
    assert rows(found) == earliest(kept) and len(kept) < 190


@pytest.mark.parametrize("cuts", [[], [40, 41, 100]])
def test_earliest_events_judged_by_arrival_hours(spark, cuts):
    """The cuts go through hours, which changes nothing."""
    data = event_lines(random.Random(2))
    hours = sorted({x[1].replace(minute=0) for x in data})
    events = list(parsed_events(data))
    newest = {h: max((ms for _, at, _, ms in events if at.replace(minute=0) == h), default=0) for h in hours}
    watermark = {h: max([0, *[newest[x] - 5000 for x in hours[:max(k - 1, 0)]]]) for k, h in enumerate(hours)}
    kept = [(line, key, ms) for line, at, key, ms in events if ms - ms % 5000 + 5000 > watermark[at.replace(minute=0)]]
    found = run_in_parts(spark, data, LINES, cuts, lambda stream, run_dir: streams.earliest_events(stream, run_dir, by_hour=True))
    assert rows(found) == earliest(kept) and len(kept) < len(events)


def test_carried_rows_keep_the_last_value_of_each_key(spark, workdir):
    table = CarriedRows(spark, workdir, "id string, n long", ["id"])
    assert table.before().count() == 0
    want = {}
    for batch in range(COMPACT_EVERY + 3):
        changed = {f"k{batch % 3}": batch, None: batch}
        for _ in range(2 if batch % 5 == 0 else 1):  # some batches run twice
            table.update(batch, spark.createDataFrame(list(changed.items()), "id string, n long"))
        want |= changed
        if batch == 4:
            early = dict(want)
    assert dict(map(tuple, table.before().collect())) == want
    assert dict(map(tuple, table.before(5).collect())) == early
    table.replace(99, table.before().where(F.col("id") == "k1"))
    assert [x.id for x in table.before().collect()] == ["k1"]
