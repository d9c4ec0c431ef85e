import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverkit.jobs import sensors
from riverkit.operators import alerts, udfs, windows, words
from riverkit.operators.parsing import parse_readings
from riverkit.sources.tables import LINES, PLAIN_LINES
from riverkit.streaming import jobs as streams
from tests.helpers import SENSOR_SAMPLE, readings, rows


def _land(spark, folder, k, data, schema):
    spark.createDataFrame(data, schema).repartition(1).write.parquet(os.path.join(folder, f"part-{k:04d}"))


def test_jump_alert_stream_survives_restarts(spark, workdir):
    """Lines arrive in three files; the stream stops after each and resumes from its checkpoint."""
    values = ["a,1,10.0", "b,1,50.0", "a,2,25.0", "bad line", "a,3,24.0", "b,2,30.0",
              "a,4,NaN", "a,5,40.0", "a,6,55.5", "b,3,30.0", "b,4,41.0"]
    landing = os.path.join(workdir, "landing")
    ts = __import__("datetime").datetime(2026, 3, 2, 6)
    run_dir = os.path.join(workdir, "run")
    result = None
    for k, chunk in enumerate([values[:4], values[4:8], values[8:]]):
        base = sum(len(c) for c in [values[:4], values[4:8], values[8:]][:k])
        _land(spark, landing, k, [(base + i + 1, ts, v) for i, v in enumerate(chunk)], LINES)
        stream = spark.readStream.schema(LINES).option("recursiveFileLookup", "true").parquet(landing)
        result = streams.jump_alerts(parse_readings(stream), run_dir, "line_id")
    got = rows(result, "line_id", "id", "prev_temperature", "temperature")
    batch_lines = spark.createDataFrame([(i + 1, ts, v) for i, v in enumerate(values)], LINES)
    want = rows(alerts.temperature_jumps(parse_readings(batch_lines), order="line_id"),
                "line_id", "id", "prev_temperature", "temperature")
    assert got == want == [(3, "a", 10.0, 25.0), (6, "b", 50.0, 30.0), (9, "a", 40.0, 55.5), (11, "b", 30.0, 41.0)]


def test_running_word_count_stream_equals_batch(spark, workdir):
    values = ["hello fling", "hello  123", "", "hello hello", "Hello world", "hello spark"]
    landing = os.path.join(workdir, "landing")
    table_run = os.path.join(workdir, "table-run")
    out = os.path.join(table_run, "counts")
    for k, (lo, hi) in enumerate([(0, 2), (2, 4), (4, 6)]):
        _land(spark, landing, k, [(i + 1, values[i]) for i in range(lo, hi)], PLAIN_LINES)
        stream = spark.readStream.schema(PLAIN_LINES).option("recursiveFileLookup", "true").parquet(landing)
        streams.running_counts_batches(words.drop_empty(words.tokenize(stream)), table_run, out)
    batch = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], PLAIN_LINES)
    want = rows(words.running_word_count(words.drop_empty(words.tokenize(batch))), "line_id", "pos", "word", "count")
    table_result = spark.read.schema("line_id long, pos int, word string, count long").parquet(out)
    assert rows(table_result, "line_id", "pos", "word", "count") == want


def test_user_functions_agree_with_built_ins(spark):
    df = readings(spark, SENSOR_SAMPLE)
    folded = udfs.reduce_window(df, ["id"], F.timestamp_seconds("timestamp"), "temperature", np.fmin, 15, 5)
    plain = udfs.reduce_window(df, ["id"], F.timestamp_seconds("timestamp"), "temperature", min, 15, 5)
    built_in = windows.sliding_min_offset(df)
    want = rows(built_in, "id", "window_start", "min_temperature")
    assert rows(folded, "id", "window_start", "temperature") == want
    assert rows(plain, "id", "window_start", "temperature") == want


def test_record_fold_keeps_the_first_time_and_the_largest_temperature(spark):
    df = readings(spark, SENSOR_SAMPLE)
    folded = udfs.fold_records(
        df, ["id"], F.timestamp_seconds("timestamp"),
        lambda a, b: a._replace(temperature=max(a.temperature, b.temperature)), 15, 5)
    want = rows(windows.sliding_max(df), "id", "window_start", "window_end", "timestamp", "max_temperature")
    assert rows(folded, "id", "window_start", "window_end", "timestamp", "temperature") == want


def test_row_maps(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, "b", 100.0), (3, "b", None)], "seq long, id string, temperature double")
    mapped = udfs.map_rows(df, sensors.fahrenheit, "seq long, id string, temperature_f double")
    assert [tuple(x) for x in mapped.where("seq < 3").orderBy("seq").collect()] == [(1, "a", 32.0), (2, "b", 212.0)]

    def halves(part):
        """Two rows for each reading, none for one without a temperature."""
        part = part.dropna()
        return part.loc[part.index.repeat(2)].assign(temperature=lambda x: x.temperature / 2)[["id", "temperature"]]

    tagged = udfs.flat_map_rows(
        df, halves, "id string, temperature double, tag string", tag=lambda x: np.where(x.temperature > 30, "high", "low"))
    assert rows(tagged) == [("a", 0.0, "low")] * 2 + [("b", 50.0, "high")] * 2
    with pytest.raises(Exception, match="one row per input row"):
        udfs.map_rows(df, lambda x: x.head(0), "seq long, id string, temperature double").collect()


def test_keyed_logic_keeps_its_state_across_batches_and_restarts(spark, workdir, monkeypatch):
    schema = "seq long, id string, temperature double"
    parts = [[(1, "a", 5.0), (2, "a", 4.0), (3, "b", None), (4, "a", 6.0)], [(5, "a", 6.0), (6, "b", 1.0), (7, "a", 7.5)]]
    monkeypatch.setattr(streams, "stream_table", lambda *_: spark.readStream.schema(schema).option(
        "recursiveFileLookup", "true").parquet(os.path.join(workdir, "landing")))
    for k, part in enumerate(parts):
        _land(spark, os.path.join(workdir, "landing"), k, part, schema)
        found = streams.hottest_so_far(spark, "unused", os.path.join(workdir, "run"))
    assert rows(found) == [(1, "a", 5.0), (4, "a", 6.0), (6, "b", 1.0), (7, "a", 7.5)]


def test_partition_sink_delivers_every_row(spark, workdir):
    """The files are read as text, apart from the code that wrote them."""
    df = spark.createDataFrame([(1, "é"), (2, None), (3, "a\nb")], "seq long, id string").repartition(2)
    udfs.write_partitions(df, lambda: udfs.JsonLinesSink(workdir))
    assert sorted(x.value for x in spark.read.text(workdir).collect()) == [
        '{"seq": 1, "id": "é"}', '{"seq": 2, "id": null}', '{"seq": 3, "id": "a\\nb"}']
