"""Topic streams and words of files: rows written by hand, over several arrivals."""

import datetime as dt
import os

from riverkit.jobs import text
from riverkit.sources import topic_values
from riverkit.sources.tables import LINES, PLAIN_LINES, TOPIC_RECORDS
from riverkit.streaming import jobs as streams
from tests.helpers import rows

NOON = dt.datetime(2026, 3, 2, 12)


def record(offset, value, topic="t", key=None):
    return key, value, topic, 0, offset, NOON, 0, None


def land(spark, folder, name, k, data, schema):
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet", f"part={k}"))


def test_consumer_reads_each_record_once(spark, workdir):
    run = os.path.join(workdir, "run")
    land(spark, workdir, "topic_records", 0, [record(1, b"a b", key=b"k"), record(2, b"\xffz", "u"), record(3, None)], TOPIC_RECORDS)
    first = rows(streams.topic_consumer_job(spark, workdir, ["t"], run), "topic", "partition", "offset", "timestamp", "key", "value")
    assert first == [("t", 0, 1, NOON, "k", "a b"), ("t", 0, 3, NOON, None, None)]
    land(spark, workdir, "topic_records", 1, [record(4, "é".encode())], TOPIC_RECORDS)
    again = rows(streams.topic_consumer_job(spark, workdir, ["t"], run), "offset", "value")
    assert again == [(1, "a b"), (3, None), (4, "é")]
    assert rows(topic_values(spark.read.parquet(os.path.join(workdir, "topic_records.parquet")), "u")) == [(0, 2, "�z")]


def test_topic_readings_and_their_rejects(spark, workdir):
    data = [record(1, b"s, 5 ,1.5"), record(2, b"bad"), record(3, None), record(4, b"s,6,2", "other"), record(5, b"s,5,1.5")]
    land(spark, workdir, "topic_records", 0, data, TOPIC_RECORDS)
    run = os.path.join(workdir, "run")
    found = streams.topic_readings_job(spark, workdir, "t", run)
    assert rows(found) == [(0, 1, "s", 5, 1.5), (0, 5, "s", 5, 1.5)]
    rejects = spark.read.parquet(os.path.join(run, "records")).where("output = 'bad'")
    assert [(x.offset, bytes(x.value)) for x in rejects.collect()] == [(2, b"bad")]


def test_topic_words(spark, workdir):
    land(spark, workdir, "topic_records", 0, [record(1, b"a b  a"), record(2, None), record(3, b"c", "u")], TOPIC_RECORDS)
    assert rows(streams.topic_word_count_job(spark, workdir, "t")) == [("a", 2), ("b", 1)]


def test_updated_totals_of_each_arrival(spark, workdir):
    land(spark, workdir, "word_lines", 0, [(1, "a b"), (2, "a"), (3, "b c"), (4, "c")], PLAIN_LINES)
    assert rows(streams.wordcount_update_batches(spark, workdir, parts=2)) == [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 2)]


def test_live_windows_close_behind_the_watermark_of_earlier_arrivals(spark, workdir):
    """The lines at 101 s and 102 s arrive after a watermark of 129 s has closed their windows."""
    data = [(1, NOON, "s,100,5"), (2, NOON, "s,130,6"), (3, NOON, "s,101,4"), (4, NOON, "s,131,7"), (5, NOON, "s,102,1"), (6, NOON, "s,190,1")]
    land(spark, workdir, "reading_lines", 0, data, LINES)
    found = streams.stream_window_late_batches(spark, workdir, parts=3)
    closed = [(x.window_start.minute * 60 + x.window_start.second, x.min_temperature) for x in found.collect()]
    assert sorted(closed) == [(90, 5.0), (95, 5.0), (100, 5.0), (120, 6.0), (125, 6.0), (130, 6.0)]


def test_words_of_text_files(spark, workdir, tmp_path):
    (tmp_path / "a.txt").write_text("fen Fen\n\nfen  x \n")
    (tmp_path / "b.txt").write_text("x\n")
    counts = text.count_file_words(spark, str(tmp_path), f"{workdir}/counts")
    assert rows(counts) == [("", 2), ("Fen", 1), ("fen", 2), ("x", 2)]
    assert sorted(x.value for x in spark.read.text(f"{workdir}/counts").collect()) == ["(,2)", "(Fen,1)", "(fen,2)", "(x,2)"]
