"""Results don't depend on how input is stored, addressed or cut into batches."""

import functools

import numpy as np
import pytest
from helpers import lines, readings, rows
from pyspark.sql import functions as F

from riverkit.operators import eventtime, parsing, udfs
from riverkit.sources import read_table, stream_table
from riverkit.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, and the same rows by address as folders of files, the last rows first."""
    target = tmp_path_factory.mktemp("tables")
    for name, order in (("readings", "seq"), ("reading_lines", "line_id"), ("word_lines", "line_id")):
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        table.repartitionByRange(3, F.desc(order)).write.parquet(f"{target}/{name}.parquet")
    read_table(spark, f"{data_dir}/sf0.001", "temperatures").write.parquet(f"{target}/temperatures.parquet")
    return f"{data_dir}/sf0.001", f"file://{target}"


@pytest.mark.parametrize("job", [
    jobs.sliding_max_stream_job, jobs.temperature_upsert_job, jobs.tokenize_stream_job, jobs.reading_index_job,
    jobs.freezing_alert_stream_job, jobs.write_partitions_job,
])
def test_same_rows_by_path_and_by_address(spark, folders, job, monkeypatch):
    plain = job(spark, folders[0])
    if job in (jobs.sliding_max_stream_job, jobs.temperature_upsert_job, jobs.tokenize_stream_job):
        monkeypatch.setattr(jobs, "stream_table", functools.partial(stream_table, max_files_per_trigger=1))
    cut = job(spark, folders[1])
    assert plain.count() == cut.count() > 0
    text = [F.to_json(F.struct(*plain.columns)).alias("row")]
    assert plain.select(text).exceptAll(cut.select(text)).isEmpty()


def test_numbers_end_with_their_text(spark):
    events = parsing.parse_keyed_events(lines(spark, ["dev-1,5", "dev-1,6\r", "dev-1,7\n"]))
    assert [x.ts_ms for x in events.collect()] == [5]


def test_huge_times_stop_no_window(spark):
    found = eventtime.on_time_window_min(readings(spark, [("a", 100, 1.0), ("a", 9_000_000_000_000_000_000, 2.0), ("a", 101, 0.0)]))
    assert {x.min_temperature for x in found.where("window_start is not null").collect()} == {1.0}


def test_fold_does_not_depend_on_batches(spark):
    data = readings(spark, [("a", 1, float(x)) for x in (100, 1, 2, 3, 4, 5)])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in (1, 2, 4, 100):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            found = udfs.reduce_window(data, ["id"], F.timestamp_seconds("timestamp"), "temperature", np.subtract, 10)
            assert [x[-1] for x in rows(found)] == [85.0]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
