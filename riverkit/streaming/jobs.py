"""Streaming jobs: the tables read as streams, stateful operators, and exactly-once sinks.

Each job reads its tables from ``folder`` with ``readStream``, runs to the end of the input
available now (``trigger(availableNow=True)``), and writes to a sink under a fresh run folder
in the cluster's shared checkpoint folder (``spark.checkpoint.dir``). The returned DataFrame
reads that sink back. Keeping the same run folder (``run_dir``) resumes from the checkpoint. Where a
job takes ``every``, such as ``"60 seconds"``, it goes on until it is stopped and saves its progress
that often.

Sinks are exactly-once: Spark's file sink commits through its own log, and ``foreachBatch``
writers key every write by the batch id, so a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from riverkit.functions import utf8_text
from riverkit.operators import parsing, relational, routing, sinks, udfs, words, windows
from riverkit.plans import order_ranges
from riverkit.session import work_path
from riverkit.sources import read_table, stream_table
from riverkit.sources.topics import decoded_records, topic_values
from riverkit.streaming.carried import CarriedRows
from riverkit.streaming.live_alerts import JumpAlerts, RiseAlerts
from riverkit.streaming.live_windows import EarliestEvent, SensorMinimum
from riverkit.streaming.processors import HottestSoFar

# Files that one micro-batch of an aggregating stream takes. Adaptive execution doesn't size the tasks that
# merge with kept state, so a long table goes through them in several batches.
BATCH_BYTES = 64 << 20


def _run_to_parquet(
    df: DataFrame, run_dir: str, mode: str = "append", name: str = "out",
) -> DataFrame:
    """Run ``df`` to the end of the available input into a Parquet sink and read it back."""
    sink, checkpoint = os.path.join(run_dir, name), os.path.join(run_dir, f"{name}-checkpoint")
    query = (
        df.writeStream.format("parquet").outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(sink)


def _run_batches(
    df: DataFrame, run_dir: str, write: Callable[[DataFrame, int], None], mode: str = "append", name: str = "out",
    every: str | None = None,
) -> None:
    """Run ``df`` through a ``foreachBatch`` writer: to the end of the available input, or a
    micro-batch ``every`` so often until the query is stopped."""
    checkpoint = os.path.join(run_dir, f"{name}-checkpoint")
    query = (
        df.writeStream.outputMode(mode).foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to ``path/batch_id=<id>``; a replayed batch overwrites itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def _printed(readings: DataFrame, run_dir: str, batch_id: int, label: str) -> None:
    """Write a batch's readings as the lines that a console would show."""
    lines = sinks.print_labelled(readings, label, keep=[])
    sinks.write_lines(lines, os.path.join(run_dir, label, f"batch_id={batch_id}"), mode="overwrite")


def _latest_updates(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Final result of an update-mode stream: per key, the row of its latest batch."""
    updates = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    value_cols = [c for c in updates.columns if c not in (*keys, "batch_id")]
    last = F.max_by(F.struct(*value_cols), "batch_id").alias("__last")
    return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in value_cols])


def arrival_slices(df: DataFrame, order: str, parts: int) -> list[DataFrame]:
    """``df`` cut into ``parts`` slices at ranges of ``order``, in arrival order."""
    ranges = order_ranges(df, order, min_buckets=parts)
    bucket = ranges.bucket()
    width = max(1, -(-ranges.count // parts))
    return [
        df.where((bucket >= F.lit(k * width)) & (bucket < F.lit((k + 1) * width)))
        for k in range(parts)
    ]


def land(slice_df: DataFrame, landing: str, k: int) -> str:
    """Write one arrival under ``landing``, in as many files as it has partitions. A stream that is
    run to its end after each arrival takes each as one micro-batch."""
    folder = os.path.join(landing, f"part-{k:04d}")
    slice_df.write.parquet(folder)
    return folder


# --- stateful alert and count streams ----------------------------------------------------

def jump_alerts(readings: DataFrame, run_dir: str, order: str = "seq", every: str | None = None) -> DataFrame:
    """Jump alerts over a stream of readings in ``order``, state per sensor across batches and runs."""
    jumps = JumpAlerts(readings.sparkSession, run_dir, order)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _printed(batch, run_dir, batch_id, "input")
            jumps.add(batch, batch_id)
        finally:
            batch.unpersist()

    _run_batches(readings, run_dir, write, every=every)
    return jumps.result()


def jump_alert_stream_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, every: str | None = None
) -> DataFrame:
    """Parse reading lines as a stream and alert on jumps above 10 degrees; resumable. The parsed
    input is printed under ``input`` in the run folder."""
    run_dir = run_dir or work_path(spark, "jump-alerts")
    parsed = parsing.parse_readings(stream_table(spark, folder, "reading_lines"))
    return jump_alerts(parsed, run_dir, "line_id", every)


def resume_from_checkpoint(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Jump alerts over readings arriving in ``runs`` parts, the stream stopped after each
    part and restarted from its checkpoint; the sink ends up with every alert once."""
    run_dir = work_path(spark, "resume")
    landing = os.path.join(run_dir, "landing")
    readings = read_table(spark, folder, "readings")
    result = None
    for k, piece in enumerate(arrival_slices(readings, "seq", runs)):
        land(piece, landing, k)
        stream = spark.readStream.schema(readings.schema).option("recursiveFileLookup", "true").parquet(landing)
        result = jump_alerts(stream, run_dir)
    return result


def rising_alerts_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, clock: str | None = "received_at",
    every: str | None = None,
) -> DataFrame:
    """Alert on sensors whose temperature rises and doesn't fall for a second of processing time.

    ``clock`` names the column that says when a reading was processed; with ``None`` it is the wall
    clock at arrival, as on a live feed.
    """
    run_dir = run_dir or work_path(spark, "rising")
    rises = RiseAlerts(spark, run_dir)
    arrival = F.current_timestamp() if clock is None else F.col(clock)
    readings = stream_table(spark, folder, "readings").withColumn("__arrival", arrival)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rises.add(batch, batch_id, F.col("__arrival"))
        finally:
            batch.unpersist()

    _run_batches(readings, run_dir, write, every=every)
    return rises.result()


def running_counts_batches(tokens: DataFrame, run_dir: str, out: str) -> None:
    """Running word counts over a stream of tokens, kept JVM-side across micro-batches.

    Each micro-batch numbers its occurrences per word with an ordered scan, adds the word's
    total from earlier batches, writes the rows under ``out``, and passes on the totals of the
    words it met. A replayed batch reads the same earlier totals and rewrites the same outputs, so
    results are exactly once.
    """
    totals = CarriedRows(tokens.sparkSession, os.path.join(run_dir, "totals"), "word string, total long", ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        before = totals.before(batch_id)
        batch.persist()
        try:
            running = words.running_word_count(batch)
            total = F.coalesce(F.col("total"), F.lit(0))
            counted = running.join(before, on="word", how="left").select(
                "line_id", "pos", "word", (F.col("count") + total).alias("count")
            )
            counted.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
            added = batch.groupBy("word").agg(F.count(F.lit(1)).alias("added"))
            totals.update(batch_id, added.join(before, on="word", how="left").select(
                "word", (F.col("added") + total).alias("total")
            ))
        finally:
            batch.unpersist()

    _run_batches(tokens, run_dir, write)


def wordcount_stream_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running word count over a stream of lines: the new total for every occurrence."""
    run_dir = run_dir or work_path(spark, "wordcount-stream")
    out = os.path.join(run_dir, "counts")
    tokens = words.drop_empty(words.tokenize(stream_table(spark, folder, "word_lines")))
    running_counts_batches(tokens, run_dir, out)
    return spark.read.schema("line_id long, pos int, word string, count long").parquet(out) \
        .select("line_id", "pos", "word", "count")


def wordcount_update_batches(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Streaming word count in update mode over lines arriving in ``parts``: each
    micro-batch emits the new total of every word it touched, ``(batch_id, word, count)``."""
    run_dir = work_path(spark, "wordcount-update")
    lines = read_table(spark, folder, "word_lines")
    landing = os.path.join(run_dir, "landing")
    out = os.path.join(run_dir, "updates")
    for k, piece in enumerate(arrival_slices(lines, "line_id", parts)):
        land(piece, landing, k)
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(landing)
        counts = words.word_count(words.drop_empty(words.tokenize(stream)))
        _run_batches(counts, run_dir, _batch_writer(out), mode="update")
    return spark.read.schema("word string, count long, batch_id long").parquet(out) \
        .select("batch_id", "word", "count")


def tokenize_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read once as a finite stream and split into ``(line_id, pos, word)``."""
    run_dir = work_path(spark, "tokenize")
    return _run_to_parquet(words.tokenize(stream_table(spark, folder, "word_lines")), run_dir)


def topic_word_count_job(spark: SparkSession, folder: str, topic: str = "demo-messages") -> DataFrame:
    """Running word totals over a topic's values read as a stream; returns the final totals."""
    run_dir = work_path(spark, "topic-words")
    records = stream_table(spark, folder, "topic_records")
    values = topic_values(records, topic).where(F.col("value").isNotNull())
    counts = words.word_count(words.drop_empty(words.tokenize(values, keep=["partition", "offset"])))
    out = os.path.join(run_dir, "updates")
    _run_batches(counts, run_dir, _batch_writer(out), mode="update")
    return _latest_updates(spark, out, ["word"], "word string, count long")


# --- stateless streams -------------------------------------------------------------------

def freezing_alert_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed reading lines on the main output and freezing alerts on a side output, which are made
    from what the main output wrote of each micro-batch; returns the side output."""
    run_dir = work_path(spark, "freezing")
    parsed = parsing.parse_readings(stream_table(spark, folder, "reading_lines"))
    main_path, side_path = os.path.join(run_dir, "main"), os.path.join(run_dir, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        main = os.path.join(main_path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(main)
        _, side = routing.freezing_alerts(batch.sparkSession.read.schema(parsed.schema).parquet(main), keep=["line_id"])
        side.write.mode("overwrite").parquet(os.path.join(side_path, f"batch_id={batch_id}"))

    _run_batches(parsed, run_dir, write)
    return spark.read.schema("line_id long, id string, message string").parquet(side_path) \
        .select("line_id", "id", "message")


def student_query_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed student lines viewed as a table; the continuous query keeps students aged 25."""
    run_dir = work_path(spark, "students")
    parsed = parsing.parse_students(stream_table(spark, folder, "student_lines"))
    view = relational.stream_table(spark, parsed, "students")
    query = relational.select_where(view, "line_id,uid,name,age", "age=25")
    return _run_to_parquet(query, run_dir)


def topic_consumer_job(
    spark: SparkSession, folder: str, topics: list[str] | None = None, run_dir: str | None = None,
) -> DataFrame:
    """Every record of the subscribed topics (all by default) with key and value as text;
    the checkpoint records progress, so reusing ``run_dir`` resumes after the last record."""
    run_dir = run_dir or work_path(spark, "consumer")
    records = decoded_records(stream_table(spark, folder, "topic_records"), topics)
    return _run_to_parquet(records, run_dir)


def topic_readings_job(
    spark: SparkSession, folder: str, topic: str = "sensor-readings", run_dir: str | None = None
) -> DataFrame:
    """Typed readings from a topic read as a stream: ``(partition, offset, id, timestamp, temperature)``.

    Records whose value doesn't parse are kept apart, whole, under ``records/batch_id=*/output=bad`` in
    the run folder. Records without a value are neither.
    """
    run_dir = run_dir or work_path(spark, "topic-readings")
    out = os.path.join(run_dir, "records")
    records = stream_table(spark, folder, "topic_records").where((F.col("topic") == topic) & F.col("value").isNotNull())
    sensor, seconds, temperature, parsed = parsing.reading_fields(utf8_text(F.col("value")))
    rows = records.withColumns({"id": sensor, "seconds": seconds, "temperature": temperature, "parsed": parsed})

    def write(batch: DataFrame, batch_id: int) -> None:
        good = F.col("parsed")
        routing.deliver(batch, {"good": good, "bad": ~good}, os.path.join(out, f"batch_id={batch_id}"), "overwrite")

    _run_batches(rows, run_dir, write)
    schema = T.StructType([*rows.schema, T.StructField("batch_id", T.LongType()), T.StructField("output", T.StringType())])
    return spark.read.schema(schema).parquet(out).where("output = 'good'").select(
        "partition", "offset", "id", F.col("seconds").alias("timestamp"), "temperature"
    )


# --- windows on streams ------------------------------------------------------------------

def sliding_max_stream_job(spark: SparkSession, folder: str, clock: str = "received_at") -> DataFrame:
    """Per sensor, 15 s / 5 s processing-time windows: first-arrived timestamp and maximum.

    The processing time is stamped on arrival; ``clock`` names the column that carries it
    (pass ``None`` to use the wall clock). Runs in update mode; the result is each window's
    latest update.
    """
    run_dir = work_path(spark, "sliding-max")
    readings = stream_table(spark, folder, "readings", max_bytes_per_trigger=BATCH_BYTES)
    stamped = readings.withColumn("proc_time", F.current_timestamp() if clock is None else F.col(clock))
    if clock is None:
        # The wall clock never runs behind, so old windows can go; a replayed one may arrive in any order.
        stamped = stamped.withWatermark("proc_time", "1 minute")
    agg = windows.sliding_max(stamped, 15, 5, time=F.col("proc_time"))
    out = os.path.join(run_dir, "updates")
    _run_batches(agg, run_dir, _batch_writer(out), mode="update")
    return _latest_updates(
        spark, out, ["id", "window_start"],
        "id string, window_start timestamp, window_end timestamp, timestamp long, max_temperature double",
    )


def stream_window_late_batches(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Sliding 15 s / 5 s minima on a live stream of reading lines arriving in ``parts``,
    with Spark's watermark (1 s): a micro-batch is judged by the previous batch's
    watermark, and windows are emitted once the watermark passes their end."""
    run_dir = work_path(spark, "late-batches")
    lines = read_table(spark, folder, "reading_lines")
    landing = os.path.join(run_dir, "landing")
    result = None
    for k, piece in enumerate(arrival_slices(lines, "line_id", parts)):
        land(piece, landing, k)
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(landing)
        parsed = parsing.parse_readings(stream).withColumn("event_time", windows.event_time_seconds(F.col("timestamp")))
        agg = windows.window_min(parsed.withWatermark("event_time", "1 second"), 15, 5, time=F.col("event_time"))
        result = _run_to_parquet(agg, run_dir)
    return result


def sensor_windows(lines: DataFrame, run_dir: str, every: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Two outputs of a stream of reading lines in line order: each sensor's minimum over 15 s / 5 s
    windows, and alerts on rising temperatures by arrival time. The parsed input is printed
    under ``input`` in the run folder."""
    spark = lines.sparkSession
    minimum, rises = SensorMinimum(spark, run_dir), RiseAlerts(spark, run_dir, order="line_id")
    parsed = parsing.parse_readings(lines, keep=["line_id", "received_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _printed(batch, run_dir, batch_id, "input")
            minimum.add(batch, batch_id)
            rises.add(batch, batch_id, F.col("received_at"))
        finally:
            batch.unpersist()

    _run_batches(parsed, run_dir, write, every=every)
    return minimum.result(), rises.result()


def sensor_window_stream_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """15 s / 5 s minima over a stream of reading lines with a 1 s lateness bound judged per line; end
    of input closes every window. Its second output, rising-temperature alerts, is written beside it."""
    lines = stream_table(spark, folder, "reading_lines")
    return sensor_windows(lines, run_dir or work_path(spark, "sensor-windows"))[0]


def earliest_events(lines: DataFrame, run_dir: str, by_hour: bool = False, every: str | None = None) -> DataFrame:
    """The earliest event per key and 5 s window of a stream of event lines.

    Lines more than 5 s behind are dropped: behind the lines before them, or with ``by_hour`` behind
    earlier arrival hours, however these are cut into micro-batches.
    """
    events = EarliestEvent(lines.sparkSession, run_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if by_hour:
                events.add_hours(batch, batch_id)
            else:
                events.add(parsing.parse_keyed_events(batch), batch_id)
        finally:
            batch.unpersist()

    _run_batches(lines, run_dir, write, every=every)
    return events.result()


def keyed_event_window_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Earliest event per key and 5 s window among events on time under a 5000 ms
    watermark judged per line; end of input closes every window."""
    lines = stream_table(spark, folder, "event_lines")
    return earliest_events(lines, run_dir or work_path(spark, "event-windows"))


def keyed_event_window_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Earliest event per key and 5 s window where the watermark moves only from one hour of arrivals
    to the next."""
    lines = stream_table(spark, folder, "event_lines")
    return earliest_events(lines, run_dir or work_path(spark, "event-hours"), by_hour=True)


# --- sinks -------------------------------------------------------------------------------

def temperature_upsert_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Load streamed readings into the temperatures table by update-or-insert per sensor.

    Each micro-batch writes the sensors it touched, with the ``seq`` of each value: the later reading
    wins, however the readings are cut into batches, and a replayed batch rewrites its own rows.
    """
    run_dir = run_dir or work_path(spark, "upsert")
    loaded = CarriedRows(spark, os.path.join(run_dir, "loaded"), "sensor string, temp double, seq long", ["sensor"])

    def latest(rows: DataFrame) -> DataFrame:
        order = F.coalesce("seq", F.lit(-1 << 63))
        return rows.groupBy("sensor").agg(F.max_by("temp", order).alias("temp"), F.max("seq").alias("seq"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.last_values(batch).select(F.col("id").alias("sensor"), F.col("temperature").alias("temp"), "seq")
        before = loaded.before(batch_id).join(new.select("sensor"), "sensor", "left_semi")
        loaded.update(batch_id, latest(before.unionByName(new)))

    _run_batches(stream_table(spark, folder, "readings"), run_dir, write)
    stored = read_table(spark, folder, "temperatures").withColumn("seq", F.lit(None).cast("long"))
    return latest(stored.unionByName(loaded.before())).select("sensor", "temp")


def reading_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as a search document for index 'sensor'; the documents of each micro-batch are
    written, then read back as bulk request lines, so that no task holds them in memory. Returns
    ``(seq, index, doc)``."""
    run_dir = work_path(spark, "index")
    docs = sinks.reading_documents(stream_table(spark, folder, "readings"))
    bulk, kept = os.path.join(run_dir, "bulk"), os.path.join(run_dir, "documents")

    def write(batch: DataFrame, batch_id: int) -> None:
        part = os.path.join(kept, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(part)
        written = batch.sparkSession.read.schema(docs.schema).parquet(part)
        sinks.bulk_lines(written).write.mode("overwrite").text(os.path.join(bulk, f"batch_id={batch_id}"))

    _run_batches(docs, run_dir, write)
    return spark.read.schema(docs.schema).parquet(kept).select("seq", "index", "doc")


def write_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver every reading through a user partition sink (JSON lines, one file per
    partition) and read back what was delivered."""
    run_dir = work_path(spark, "partition-sink")
    readings = read_table(spark, folder, "readings").select("seq", "id", "timestamp", "temperature")
    udfs.write_partitions(readings, lambda: udfs.JsonLinesSink(run_dir))
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType()),
    ])
    return spark.read.schema(schema).option("allowNonNumericNumbers", "true").json(os.path.join(run_dir, "*.json"))


def hottest_so_far(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every reading that is hotter than all earlier ones of its sensor, found by user logic that keeps
    a value for each sensor between micro-batches: ``(seq, id, temperature)``."""
    readings = stream_table(spark, folder, "readings").select("seq", "id", "temperature")
    found = udfs.process_keyed(readings, ["id"], HottestSoFar(), "seq long, id string, temperature double")
    return _run_to_parquet(found, run_dir or work_path(spark, "hottest"))
