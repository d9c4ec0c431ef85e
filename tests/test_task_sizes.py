"""Tasks get no more rows as tables grow."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riverkit.jobs import sensors
from riverkit.operators import eventtime, routing, windows
from riverkit.sources import read_table
from riverkit.streaming import jobs as streams


def test_ranges_of_running_maxima_stay_short(spark):
    rows = spark.range(3_000_000)
    ranges = eventtime.watermark_ranges(rows, "id")
    assert ranges.width <= 1 << 18
    assert rows.groupBy(ranges.bucket()).count().count() == ranges.count


def test_outputs_are_written_without_sorting(spark, workdir):
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2
    rows = spark.range(100)
    outputs = routing.deliver(rows, {"all": F.lit(True), "even": F.col("id") % 2 == 0}, workdir)
    assert {name: df.count() for name, df in outputs.items()} == {"all": 100, "even": 50}


def test_a_task_reads_a_bounded_part_of_a_table(spark, workdir):
    """Spark counts 4 MB for opening a file, so 64 small files stand for a table of 256 MB."""
    spark.range(64).select(F.col("id").alias("seq")).repartition(64).write.parquet(f"{workdir}/readings.parquet")
    assert read_table(spark, workdir, "readings").rdd.getNumPartitions() >= 10


def test_a_long_stream_of_windows_takes_several_batches(spark, workdir, monkeypatch):
    start = datetime(2026, 3, 2, 6)
    rows = [(i, f"s{i % 2}", 1_772_431_200 + i, float(i * 7 % 11), start + timedelta(seconds=i)) for i in range(60)]
    table = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double, received_at timestamp")
    for part in range(3):
        table.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(f"{workdir}/readings.parquet")
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    monkeypatch.setattr(streams, "work_path", lambda _, name: f"{workdir}/{name}")
    found = streams.sliding_max_stream_job(spark, workdir)
    assert sorted(found.collect()) == sorted(sensors.sliding_max_processing_time(spark, workdir).collect())
    batches = spark.read.parquet(f"{workdir}/sliding-max/updates").select("batch_id").distinct().count()
    assert batches == 3


def test_readings_are_aggregated_before_they_are_repeated_for_each_window(spark):
    rows = spark.range(100).select(
        F.col("id").alias("seq"), F.lit("a").alias("id"), F.col("id").alias("timestamp"), F.col("id").cast("double").alias("temperature")
    )
    for found in (windows.sliding_max(rows), windows.sliding_min(rows), windows.sliding_min_offset(rows)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("Expand") < plan.rindex("Aggregate")


def test_stored_batches_are_not_held_in_memory(spark, workdir, monkeypatch):
    def held(*_):
        raise AssertionError("a batch was held in memory")

    rows = [(i, f"s{i % 2}", 1_772_431_200 + i, float(i), datetime(2026, 3, 2, 6)) for i in range(40)]
    spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double, received_at timestamp") \
        .write.parquet(f"{workdir}/readings.parquet")
    spark.createDataFrame([(i, f"s,{1_772_431_200 + i},{i}", rows[0][4]) for i in range(40)], "line_id long, value string, received_at timestamp") \
        .write.parquet(f"{workdir}/reading_lines.parquet")
    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    monkeypatch.setattr(streams, "work_path", lambda _, name: f"{workdir}/{name}")
    docs = streams.reading_index_job(spark, workdir).collect()
    lines = [x.value for x in spark.read.text(f"{workdir}/index/bulk").collect()]
    assert len(docs) == 40 and sorted(lines[1::2]) == sorted(x.doc for x in docs)
    assert streams.freezing_alert_stream_job(spark, workdir).count() == 32
