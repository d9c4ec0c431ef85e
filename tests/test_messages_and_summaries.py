"""Message audits, delays and publishing, sessions, hourly summaries, numbered lines and two-way outputs."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riverkit.jobs import messages as jobs, sensors
from riverkit.operators import messages, percentiles, routing, sessions, sinks
from riverkit.sources import numbered_lines
from riverkit.sources.tables import LINES
from tests.helpers import rows

NOON = dt.datetime(2026, 3, 2, 12)


def test_delivery_audit(spark):
    receipts = spark.createDataFrame(
        [("1", "t", None), ("1", "t", 5), ("1", "t", 5), ("2", "t", 6), ("3", "t", None), ("01", "t", 7), ("1", "u", 8), ("é", "t", 9)],
        "msg_key string, topic string, offset long")
    records = spark.createDataFrame(
        [(b"1", "t"), (b"1", "t"), (b"3", "t"), (None, "t"), (b"9", "t"), ("é".encode(), "t"), (b"\xff", "t")], "key binary, topic string")
    assert rows(messages.delivery_audit(receipts, records)) == [
        ("t", "01", True, 0), ("t", "1", True, 2), ("t", "2", True, 0), ("t", "3", False, 1), ("t", "é", True, 1), ("u", "1", True, 0)]


def test_exact_percentile_equals_a_full_sort(spark):
    rng = random.Random(3)
    values = [(rng.choice("abc"), rng.choice([rng.randint(-50, 50), rng.randint(-2**62, 2**62), 7])) for _ in range(900)]
    values += [(None, -5), ("d", None), ("e", 2**63 - 1), ("e", -2**63)]
    df = spark.createDataFrame(values, "id string, value long")
    groups = defaultdict(list)
    for key, value in values:
        if value is not None:
            groups[key].append(value)
    for percent in (1, 50, 99, 100):
        found = dict(map(tuple, percentiles.exact_percentile(df, ["id"], "value", percent).collect()))
        assert found == {k: sorted(v)[-(-len(v) * percent // 100) - 1] for k, v in groups.items()}


def test_message_delays(spark):
    sent = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    values = [f"{sent},x".encode(), f"{sent - 250},{sent},x".encode(), f"{sent + 40},".encode() + b"\xff", f"{sent}".encode(), b"12,x", None]
    df = spark.createDataFrame([("t", x, NOON + dt.timedelta(microseconds=1999)) for x in values], "topic string, value binary, timestamp timestamp")
    assert rows(messages.message_delay_report(df)) == [("t", NOON, 3, 251, 251)]


def test_published_messages_are_counted_by_the_write(spark, workdir):
    df = spark.createDataFrame([("t", str(k), "v") for k in range(50)], "topic string, key string, value string")
    assert messages.counted_write(df, lambda x: x.write.parquet(workdir)) == 50
    assert spark.read.parquet(workdir).count() == 50


def test_published_readings(spark, workdir):
    spark.createDataFrame(
        [(7, "s", 1, None, NOON)], "seq long, id string, timestamp long, temperature double, received_at timestamp"
    ).write.parquet(os.path.join(workdir, "readings.parquet"))
    sent = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert rows(jobs.published_readings(spark, workdir)) == [("test", "7", f"{sent},message_7")]


@pytest.mark.parametrize("span", [1, 7, 3600])
def test_sessions_are_the_same_for_any_range(spark, span):
    rng = random.Random(6)
    data = [(rng.choice(["a", "b", None]), rng.randint(-300, 900)) for _ in range(120)] + [("a", None), ("c", 2**63 - 1), ("c", -2**63)]
    want = []
    for key in ("a", "b", "c", None):
        times = sorted(t for k, t in data if k == key and t is not None)
        for t in times:
            if want and want[-1][0] == key and want[-1][3] and t - want[-1][2] < 10:
                want[-1][2:] = t, want[-1][3] + 1
            else:
                want.append([key, t, t, 1])
    found = sessions.sessions(spark.createDataFrame(data, "id string, timestamp long"), gap=10, span=span)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want), key=str)


def test_hourly_summary_is_replaced_as_a_whole(spark, workdir):
    """Made-up lines; the second run has fewer."""
    values = ["a,3600,1", " a , 3600 , 1.0", "a,7199,NaN", "a,7200,inf", "b,-1,2.5", "b,-2,3.5", "bad", "a,9223372036854775807,1"]
    for some in (values, values[2:]):
        lines = spark.createDataFrame([(k, NOON, x) for k, x in enumerate(some)], LINES)
        summary, bad = sensors.hourly_temperatures(lines, workdir)
    hour = dt.timedelta(hours=1)
    epoch = dt.datetime(1970, 1, 1)
    assert sorted(map(tuple, summary.collect()), key=str) == sorted([
        ("a", epoch + hour, 1, None, None, None), ("a", epoch + 2 * hour, 1, None, None, None), ("b", epoch - hour, 2, 2.5, 3.5, 3.0)], key=str)
    assert rows(bad) == [(4, "bad"), (5, "a,9223372036854775807,1")]


def test_line_numbers_of_files_in_several_splits(spark, tmp_path):
    texts = {
        "a.txt": "\n".join(f"line {k}" + "x" * (k % 50) for k in range(400)) + "\n", "b.txt": "one\r\n\r\n\n tw\ro \nlast\r", "c.txt": "", "d.txt": "é\r\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        found = rows(numbered_lines(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [("a.txt", k + 1, f"line {k}" + "x" * (k % 50)) for k in range(400)]
    want += [("b.txt", k + 1, x) for k, x in enumerate(["one", "", "", " tw\ro ", "last\r"])] + [("d.txt", 1, "é")]
    assert found == sorted(want)


def test_both_outputs_come_from_one_write(spark, workdir):
    df = spark.createDataFrame([(1, "a", 5, 31.9), (2, "b", 6, 32.0), (3, "c", 7, None), (4, "d", 8, float("nan"))],
                               "seq long, id string, timestamp long, temperature double")
    main, alerts = sensors.freezing_outputs(df, f"{workdir}/all")
    assert rows(main, "seq") == [(1,), (2,), (3,), (4,)] and rows(alerts) == [(1, "a", "freezing alert for a")]
    main, alerts = sensors.freezing_outputs(df, f"{workdir}/diverted", divert=True)
    assert rows(main, "seq") == [(2,), (3,), (4,)] and rows(alerts, "seq") == [(1,)]
    none = routing.deliver(df, {"no": F.lit(False)}, f"{workdir}/none")["no"]
    assert none.count() == 0 and none.columns == df.columns


def test_printed_lines_are_written(spark, workdir):
    df = spark.createDataFrame([(1, "a", 5, 1e7), (2, "b", 6, None)], "seq long, id string, timestamp long, temperature double")
    sinks.write_lines(sinks.print_labelled(df, "input"), workdir)
    assert sorted(x.value for x in spark.read.text(workdir).collect()) == ["input> (a,5,1.0E7)", "input> (b,6,null)"]
