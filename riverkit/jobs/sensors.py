"""Sensor jobs over a folder of tables: parsing, routing, alerts, windows, watermarks and sinks.

Every job takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns
its result as a DataFrame; writing the result is left to the caller or to the streaming
runners in :mod:`riverkit.streaming.jobs`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.operators import alerts, eventtime, incidents, parsing, relational, routing, sessions, sinks, udfs, windows
from riverkit.plans import order_ranges
from riverkit.session import work_path
from riverkit.sources import read_table
from riverkit.streaming.carried import CarriedRows


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows as written to a new folder of that name under the shared folder."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- parsing -----------------------------------------------------------------------------

def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings ``(line_id, id, timestamp, temperature)`` from raw reading lines."""
    return parsing.parse_readings(read_table(spark, folder, "reading_lines"))


def reading_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw reading lines that do not parse, unchanged, written to a quarantine table:
    ``(line_id, value)``."""
    return _written(parsing.quarantine_readings(read_table(spark, folder, "reading_lines")), "quarantine")


def parse_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, key, ts_ms)`` from raw ``key,millis`` lines, untrimmed."""
    return parsing.parse_keyed_events(read_table(spark, folder, "event_lines"))


def parse_students(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, uid, name, age)`` from raw student lines, fields trimmed."""
    return parsing.parse_students(read_table(spark, folder, "student_lines"))


def select_where(spark: SparkSession, folder: str) -> DataFrame:
    """Students aged exactly 25, as the relational query ``select uid,name,age where age=25``."""
    return relational.select_where(parse_students(spark, folder), "uid,name,age", "age=25")


def reading_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading narrowed to ``(seq, id, temperature)``."""
    return relational.project_fields(_readings(spark, folder), "seq", "id", "temperature")


# --- routing -----------------------------------------------------------------------------

def tag_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged 'high' above 30 degrees, else 'low'."""
    return routing.tag_by_threshold(_readings(spark, folder)).select("seq", "id", "temperature", "tag")


def select_tags(spark: SparkSession, folder: str, tags: tuple[str, ...] = (routing.HIGH,)) -> DataFrame:
    """The branch of the given tags (the high branch by default)."""
    return routing.select_tags(tag_by_threshold(spark, folder), tags)


def merge_status(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as 'warning' merged with low readings as 'healthy'."""
    tagged = tag_by_threshold(spark, folder)
    return routing.merge_status(
        routing.select_tags(tagged, [routing.HIGH]), routing.select_tags(tagged, [routing.LOW])
    )


def freezing_outputs(readings: DataFrame, path: str, divert: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(main, alerts)``, both written under ``path`` from one read: the readings, and an alert for each one
    below 32 degrees. With ``divert``, alerting readings leave the main output."""
    freezing = routing.is_below(F.col("temperature"), routing.FREEZING)
    main = ~freezing if divert else F.lit(True)
    outputs = routing.deliver(readings, {"main": main, "alerts": freezing}, path)
    message = routing.freezing_alert_message(F.col("id"))
    return outputs["main"], outputs["alerts"].select("seq", "id", message.alias("message"))


def freezing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts ``(seq, id, message)`` for readings below 32 degrees, delivered beside all readings."""
    return freezing_outputs(_readings(spark, folder), work_path(spark, "freezing"))[1]


def divert_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that stay after those below 32 degrees were diverted to an output of alerts."""
    main, _ = freezing_outputs(_readings(spark, folder), work_path(spark, "diverted"), divert=True)
    return main.select("seq", "id", "timestamp", "temperature")


def print_labelled(spark: SparkSession, folder: str, label: str | None = "input") -> DataFrame:
    """Readings rendered as console lines ``input> (id,timestamp,temperature)``, and written as text."""
    lines = sinks.print_labelled(_readings(spark, folder), label)
    sinks.write_lines(lines, work_path(spark, "printed"))
    return lines


# --- summaries ---------------------------------------------------------------------------

def sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each sensor was active: its readings, parted where it was silent for 60 s or more."""
    return sessions.sessions(_readings(spark, folder), gap=60)


def hourly_temperatures(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """``(summary, bad lines)``, both tables under ``target``: temperatures per sensor and hour of
    event time, and the lines that give no reading.

    Lines that repeat a reading count once. Each table has one folder per run and is read from the
    newest, so a rerun replaces it as a whole and readers never see half of it.
    """
    spark = lines.sparkSession
    sensor, seconds, temperature, parsed = parsing.reading_fields(F.col("value"))
    rows = lines.select("line_id", "value", sensor.alias("id"), seconds.alias("timestamp"), temperature.alias("temperature"), parsed.alias("parsed"))
    fits = windows.event_time_seconds(F.col("timestamp")).isNotNull()
    hour = windows.event_time_seconds(F.when(fits, F.col("timestamp") - F.pmod("timestamp", F.lit(3600))))
    rows = rows.withColumn("hour_start", hour)
    good = F.col("parsed") & F.col("hour_start").isNotNull()
    outputs = routing.deliver(rows, {"good": good, "bad": ~good}, work_path(spark, "hourly"))

    finite = F.when(~F.isnan("temperature") & (F.abs("temperature") != float("inf")), F.col("temperature"))
    summary = outputs["good"].select("id", "timestamp", "temperature", "hour_start").distinct().groupBy("id", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"), F.min(finite).alias("min_temperature"),
        F.max(finite).alias("max_temperature"), F.avg(finite).alias("avg_temperature"),
    )
    tables = []
    for name, keys, table in (("summary", ["id", "hour_start"], summary), ("bad", ["line_id"], outputs["bad"].select("line_id", "value"))):
        kept = CarriedRows(spark, f"{target}/{name}", table.schema, keys)
        kept.replace(kept.next_id(), table)
        tables.append(kept.before())
    return tables[0], tables[1]


def sensor_hourly_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hourly temperatures per sensor from raw lines; bad lines go to a table beside the summary."""
    return hourly_temperatures(read_table(spark, folder, "reading_lines"), target or work_path(spark, "hourly-summary"))[0]


def freezing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's freezing readings merged into incidents with their length and coldest value."""
    return incidents.freezing_episodes(_readings(spark, folder))


def window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s minima that a live job with a 1 s lateness bound got wrong or missed."""
    return incidents.window_corrections(_readings(spark, folder), 15, 5, 1.0)


def busiest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest keys of the past hour, every five minutes."""
    return incidents.busiest_keys(parse_keyed_events(spark, folder), 3)


# --- alerts ------------------------------------------------------------------------------

def temperature_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps of more than 10 degrees between a sensor's consecutive readings."""
    return alerts.temperature_jumps(_readings(spark, folder))


def temperature_jumps_seeded(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """As :func:`temperature_jumps`, with an unset previous temperature reading as 0.0."""
    return alerts.temperature_jumps(_readings(spark, folder), threshold=threshold, initial=0.0)


def rising_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rises not followed by a fall within one second of event time."""
    return alerts.rising_alerts(_readings(spark, folder), hold=1)


def rising_alerts_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rises not followed by a fall within one second of processing (arrival) time."""
    return alerts.rising_alerts_processing_time(_readings(spark, folder), hold_seconds=1.0)


def hourly_jump_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts per sensor and UTC hour of the reading's event time."""
    jumps = alerts.temperature_jumps(_readings(spark, folder), carry=["timestamp"])
    return jumps.groupBy(
        "id", F.date_trunc("hour", F.timestamp_seconds("timestamp")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("alerts"))


def sensor_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Warning and healthy readings per sensor and UTC hour."""
    tagged = routing.tag_by_threshold(_readings(spark, folder))
    return tagged.groupBy(
        "id", F.date_trunc("hour", F.timestamp_seconds("timestamp")).alias("hour_start")
    ).agg(
        F.count_if(F.col("tag") == F.lit(routing.HIGH)).alias("warning"),
        F.count_if(F.col("tag") == F.lit(routing.LOW)).alias("healthy"),
    )


def last_temperature_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's last-arrived reading: ``(id, seq, temperature)``."""
    return sinks.last_values(_readings(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies removed: the first arrival of each (id, timestamp, temperature).

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    first = F.min(F.struct("seq")).alias("__first")
    return (
        _readings(spark, folder).groupBy("id", "timestamp", "temperature").agg(first)
        .select(F.col("__first.seq").alias("seq"), "id", "timestamp", "temperature")
    )


# --- windows -----------------------------------------------------------------------------

def tumbling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5 s window, the earliest parsed event."""
    return windows.tumbling_min_by(parse_keyed_events(spark, folder), 5000)


def sliding_min_offset(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s sliding minimum with a window offset of minus eight hours."""
    return windows.sliding_min_offset(_readings(spark, folder), 15, 5, -8 * 3600)


def sliding_max(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s sliding: first-arrived reading's timestamp and maximum temperature."""
    return windows.sliding_max(_readings(spark, folder), 15, 5)


def tumbling_min(spark: SparkSession, folder: str) -> DataFrame:
    """10 s tumbling minimum per sensor."""
    return windows.tumbling_min(_readings(spark, folder), 10)


def sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    """10 s / 5 s sliding minimum per sensor."""
    return windows.sliding_min(_readings(spark, folder), 10, 5)


def processing_time_min(spark: SparkSession, folder: str) -> DataFrame:
    """10 s tumbling minimum per sensor on arrival time."""
    return windows.processing_time_min(_readings(spark, folder), 10)


def sliding_max_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s sliding maximum on arrival time, with the first-arrived reading's timestamp."""
    return windows.sliding_max(_readings(spark, folder), 15, 5, time=F.col("received_at"))


# --- event time and late data ----------------------------------------------------------

def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed keyed event with the watermark after it (running maximum minus 5000 ms)."""
    lines = read_table(spark, folder, "event_lines")
    return eventtime.watermark_trace(parsing.parse_keyed_events(lines), 5000, ranges=eventtime.watermark_ranges(lines, "line_id"))


def reading_watermarks(spark: SparkSession, folder: str, bound: float = 1.0) -> DataFrame:
    """Each reading's event time and the watermark trailing the largest event time by ``bound``."""
    return eventtime.reading_watermarks(_readings(spark, folder), bound)


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed events that 5 s windows drop because the 5000 ms watermark closed them."""
    lines = read_table(spark, folder, "event_lines")
    return eventtime.drop_late(parsing.parse_keyed_events(lines), 5000, 5000, ranges=eventtime.watermark_ranges(lines, "line_id"))


def keyed_event_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5 s window, the earliest event among those that arrived on time."""
    lines = read_table(spark, folder, "event_lines")
    kept = eventtime.keep_on_time(
        parsing.parse_keyed_events(lines), 5000, 5000, ranges=eventtime.watermark_ranges(lines, "line_id")
    )
    return windows.tumbling_min_by(kept, 5000)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings for which some of their 15 s / 5 s windows had closed under a 1 s watermark."""
    return eventtime.late_readings(_readings(spark, folder), 15, 5, 1.0)


def late_share_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the share of readings late for at least one window."""
    return eventtime.late_share_per_sensor(_readings(spark, folder), 15, 5, 1.0)


def ascending_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s minimum with a zero-delay watermark: readings behind the newest are dropped."""
    return eventtime.on_time_window_min(_readings(spark, folder), 15, 5, 0.0)


def sensor_window_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """15 s / 5 s minimum over parsed reading lines with a 1 s lateness bound, judged per line."""
    lines = read_table(spark, folder, "reading_lines")
    readings = parsing.parse_readings(lines)
    return eventtime.on_time_window_min(readings, 15, 5, 1.0, order="line_id", ranges=eventtime.watermark_ranges(lines, "line_id"))


def parsed_line_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts over parsed reading lines in line order: ``(line_id, id, prev, temperature)``."""
    lines = read_table(spark, folder, "reading_lines")
    parsed = parsing.parse_readings(lines)
    return alerts.temperature_jumps(parsed, order="line_id", ranges=order_ranges(lines, "line_id"))


def parsed_line_freezing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing alerts over parsed reading lines: ``(line_id, id, message)``."""
    _, side = routing.freezing_alerts(parse_readings(spark, folder), keep=["line_id"])
    return side


def students_aged_25(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed students aged 25 with their line: ``(line_id, uid, name, age)``."""
    view = relational.stream_table(spark, parse_students(spark, folder), "students")
    return relational.select_where(view, "line_id,uid,name,age", "age=25")


# --- sinks -------------------------------------------------------------------------------

def temperature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The temperatures table after loading every reading as an update-or-insert by sensor."""
    return sinks.upsert_last_values(read_table(spark, folder, "temperatures"), _readings(spark, folder))


def reading_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per reading for index 'sensor': ``(seq, index, doc)``."""
    return sinks.reading_documents(_readings(spark, folder))


# --- user functions ----------------------------------------------------------------------

def fahrenheit(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user row map: temperature in degrees Fahrenheit."""
    return pd.DataFrame({
        "seq": pdf["seq"], "id": pdf["id"], "temperature_f": pdf["temperature"] * 9.0 / 5.0 + 32.0,
    })


def map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A user-supplied one-in, one-out function (Celsius to Fahrenheit) over every reading."""
    return udfs.map_rows(
        _readings(spark, folder).select("seq", "id", "temperature"), fahrenheit,
        "seq bigint, id string, temperature_f double",
    )


def reduce_window(spark: SparkSession, folder: str) -> DataFrame:
    """A user two-argument fold (minimum) over each sensor's 15 s / 5 s windows in arrival order."""
    readings = _readings(spark, folder).where(F.col("temperature").isNotNull())
    return udfs.reduce_window(
        readings, ["id"], F.timestamp_seconds("timestamp"), "temperature", np.fmin, 15, 5,
    ).withColumnRenamed("temperature", "min_temperature")


# SQL (DuckDB dialect, tables as views under their names) restating what the jobs return.

def _jvm_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _is_number_sql(expr: str) -> str:
    # Tested through the text form: DuckDB's statistics fold isnan() on Parquet columns away.
    return f"(lower(CAST({expr} AS VARCHAR)) <> 'nan')"


def _long_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _double_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({expr} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({expr}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({expr}), '-(inf|infinity)') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({expr}), '\\+?(inf|infinity)') THEN 'inf'::DOUBLE END"
    )


_READING_LINE_FIELDS = f"""
    SELECT line_id, value,
           {_jvm_trim_sql("string_split(value, ',')[1]")} AS id,
           {_long_sql(_jvm_trim_sql("string_split(value, ',')[2]"))} AS ts,
           {_double_sql(_jvm_trim_sql("string_split(value, ',')[3]"))} AS temp
    FROM reading_lines
"""

PARSED_READINGS_SQL = f"""
SELECT line_id, id, ts AS timestamp, temp AS temperature FROM ({_READING_LINE_FIELDS})
WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL
"""

BAD_READING_LINES_SQL = f"""
SELECT line_id, value FROM ({_READING_LINE_FIELDS})
WHERE id IS NULL OR ts IS NULL OR temp IS NULL
"""

PARSED_KEYED_EVENTS_SQL = f"""
SELECT line_id, string_split(value, ',')[1] AS key, {_long_sql("string_split(value, ',')[2]")} AS ts_ms
FROM event_lines WHERE {_long_sql("string_split(value, ',')[2]")} IS NOT NULL
"""

PARSED_STUDENTS_SQL = f"""
SELECT * FROM (
    SELECT line_id,
           {_long_sql(_jvm_trim_sql("string_split(value, ',')[1]"))} AS uid,
           {_jvm_trim_sql("string_split(value, ',')[2]")} AS name,
           CAST(CASE WHEN regexp_full_match({_jvm_trim_sql("string_split(value, ',')[3]")}, '[+-]?[0-9]+')
                THEN TRY_CAST({_jvm_trim_sql("string_split(value, ',')[3]")} AS INTEGER) END AS INTEGER) AS age
    FROM student_lines)
WHERE uid IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
"""

STUDENTS_AGED_25_SQL = f"SELECT uid, name, age FROM ({PARSED_STUDENTS_SQL}) WHERE age = 25"

STUDENT_LINES_AGED_25_SQL = f"SELECT line_id, uid, name, age FROM ({PARSED_STUDENTS_SQL}) WHERE age = 25"

READING_PAIRS_SQL = "SELECT seq, id, temperature FROM readings"

TAGGED_READINGS_SQL = f"""
SELECT seq, id, temperature,
       CASE WHEN temperature > 30.0 AND {_is_number_sql('temperature')} THEN 'high' ELSE 'low' END AS tag
FROM readings WHERE temperature IS NOT NULL
"""

HIGH_READINGS_SQL = f"SELECT * FROM ({TAGGED_READINGS_SQL}) WHERE tag = 'high'"

SENSOR_STATUS_SQL = f"""
SELECT seq, id, temperature, CASE WHEN tag = 'high' THEN 'warning' ELSE 'healthy' END AS status
FROM ({TAGGED_READINGS_SQL})
"""

FREEZING_ALERTS_SQL = f"""
SELECT seq, id, 'freezing alert for ' || id AS message FROM readings
WHERE temperature < 32.0 AND {_is_number_sql('temperature')}
"""

LINE_FREEZING_ALERTS_SQL = f"""
SELECT line_id, id, 'freezing alert for ' || id AS message FROM ({PARSED_READINGS_SQL})
WHERE temperature < 32.0 AND {_is_number_sql('temperature')}
"""

DIVERTED_MAIN_SQL = f"""
SELECT seq, id, timestamp, temperature FROM readings
WHERE NOT coalesce(temperature < 32.0 AND {_is_number_sql('temperature')}, false)
"""


def _jumps_sql(source: str, order: str, seeded: bool) -> str:
    prev = (
        f"coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY {order}), 0.0)" if seeded
        else f"lag(temperature) OVER (PARTITION BY id ORDER BY {order})"
    )
    first = "false" if seeded else f"row_number() OVER (PARTITION BY id ORDER BY {order}) = 1"
    return f"""
SELECT {order}, id, prev_temperature, temperature FROM (
    SELECT {order}, id, temperature, {prev} AS prev_temperature, {first} AS first_row
    FROM ({source}) WHERE temperature IS NOT NULL)
WHERE NOT first_row AND {_is_number_sql('temperature - prev_temperature')}
  AND abs(temperature - prev_temperature) > 10.0
"""


TEMPERATURE_JUMPS_SQL = _jumps_sql("SELECT * FROM readings", "seq", seeded=False)
TEMPERATURE_JUMPS_SEEDED_SQL = _jumps_sql("SELECT * FROM readings", "seq", seeded=True)
LINE_TEMPERATURE_JUMPS_SQL = _jumps_sql(PARSED_READINGS_SQL, "line_id", seeded=False)

LAST_TEMPERATURE_SQL = """
SELECT id, last.s AS seq, last.t AS temperature
FROM (SELECT id, max({'s': seq, 't': temperature}) AS last FROM readings GROUP BY id)
"""

TEMPERATURE_UPSERT_SQL = f"""
SELECT coalesce(t.sensor, l.id) AS sensor, CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE t.temp END AS temp
FROM temperatures t FULL OUTER JOIN ({LAST_TEMPERATURE_SQL}) l ON t.sensor = l.id
"""

HOURLY_JUMP_COUNTS_SQL = f"""
SELECT j.id, make_timestamp((r.timestamp - ((r.timestamp % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) AS alerts
FROM ({TEMPERATURE_JUMPS_SQL}) j JOIN readings r ON r.seq = j.seq
GROUP BY ALL
"""

STATUS_COUNTS_SQL = f"""
SELECT id, make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE temperature > 30.0 AND {_is_number_sql('temperature')}) AS warning,
       count(*) FILTER (WHERE NOT (temperature > 30.0 AND {_is_number_sql('temperature')})) AS healthy
FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

DEDUPED_READINGS_SQL = """
SELECT min(seq) AS seq, id, timestamp, temperature FROM readings GROUP BY id, timestamp, temperature
"""


def _window_min_sql(size: int, slide: int, time_us: str, agg: str = "min(temperature) AS min_temperature") -> str:
    count = -(-size // slide)
    return f"""
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + {size * 1_000_000}) AS window_end, {agg}
FROM (
    SELECT *, ({time_us}) - ((({time_us}) % {slide * 1_000_000}) + {slide * 1_000_000}) % {slide * 1_000_000}
              - k * {slide * 1_000_000} AS s
    FROM (SELECT *, unnest(range({count})) AS k FROM readings WHERE temperature IS NOT NULL))
WHERE s + {size * 1_000_000} > ({time_us})
GROUP BY id, s
"""


_EVENT_US = "timestamp * 1000000"
_ARRIVAL_US = "epoch_us(received_at)"
TUMBLING_MIN_SQL = _window_min_sql(10, 10, _EVENT_US)
SLIDING_MIN_SQL = _window_min_sql(10, 5, _EVENT_US)
SLIDING_MIN_OFFSET_SQL = _window_min_sql(15, 5, _EVENT_US)
PROCESSING_TIME_MIN_SQL = _window_min_sql(10, 10, _ARRIVAL_US)
_FIRST_AND_MAX = "arg_min(timestamp, seq) AS timestamp, max(temperature) AS max_temperature"
SLIDING_MAX_SQL = _window_min_sql(15, 5, _EVENT_US, _FIRST_AND_MAX)
PROCESSING_TIME_SLIDING_MAX_SQL = _window_min_sql(15, 5, _ARRIVAL_US, _FIRST_AND_MAX)


def _min_by_window_sql(source: str) -> str:
    return f"""
SELECT key, make_timestamp(st * 1000) AS window_start, make_timestamp((st + 5000) * 1000) AS window_end,
       best.o AS line_id, best.t AS ts_ms
FROM (SELECT key, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS st, min({{'t': ts_ms, 'o': line_id}}) AS best
      FROM ({source}) GROUP BY ALL)
"""


TUMBLING_MIN_BY_SQL = _min_by_window_sql(PARSED_KEYED_EVENTS_SQL)

WATERMARK_TRACE_SQL = f"""
SELECT line_id, key, ts_ms,
       greatest(max(ts_ms) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING), 0) - 5000 AS watermark
FROM ({PARSED_KEYED_EVENTS_SQL})
"""

READING_WATERMARKS_SQL = """
SELECT seq, id, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(max(timestamp) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) * 1000000 - 1000000) AS watermark
FROM readings
"""

_KEYED_LATENESS = f"""
SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS st,
       coalesce(ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 - 1
                <= greatest(max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 5000,
                false) AS late
FROM ({PARSED_KEYED_EVENTS_SQL})
"""

LATE_KEYED_EVENTS_SQL = f"""
SELECT line_id, key, ts_ms, make_timestamp(st * 1000) AS window_start FROM ({_KEYED_LATENESS}) WHERE late
"""

ON_TIME_KEYED_WINDOWS_SQL = _min_by_window_sql(f"SELECT line_id, key, ts_ms FROM ({_KEYED_LATENESS}) WHERE NOT late")


def _reading_windows_sql(source: str, order: str, bound_ms: int) -> str:
    """One row per reading and 15 s / 5 s window holding it, with whether it had closed."""
    return f"""
SELECT *, coalesce((s + 15) * 1000 - 1 <= prev_max * 1000 - {bound_ms}, false) AS closed
FROM (
    SELECT *, timestamp - ((timestamp % 5) + 5) % 5 - k * 5 AS s
    FROM (SELECT *, max(timestamp) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
                 unnest(range(3)) AS k
          FROM ({source})))
WHERE s + 15 > timestamp
"""


LATE_READINGS_SQL = f"""
SELECT seq, id, timestamp, CAST(count(*) FILTER (WHERE closed) AS INTEGER) AS closed_windows
FROM ({_reading_windows_sql("SELECT seq, id, timestamp FROM readings", "seq", 1000)})
GROUP BY seq, id, timestamp HAVING count(*) FILTER (WHERE closed) > 0
"""

LATE_SHARE_SQL = f"""
SELECT id, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (SELECT seq, id, bool_or(closed) AS late
      FROM ({_reading_windows_sql("SELECT seq, id, timestamp FROM readings", "seq", 1000)}) GROUP BY seq, id)
GROUP BY id
"""


def _on_time_min_sql(source: str, order: str, bound_ms: int) -> str:
    return f"""
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 15) * 1000000) AS window_end,
       min(temperature) AS min_temperature
FROM ({_reading_windows_sql(source, order, bound_ms)})
WHERE NOT closed AND temperature IS NOT NULL
GROUP BY id, s
"""


ASCENDING_WINDOW_MIN_SQL = _on_time_min_sql("SELECT * FROM readings", "seq", 0)
LINE_WINDOW_MIN_SQL = _on_time_min_sql(PARSED_READINGS_SQL, "line_id", 1000)

SESSIONS_SQL = """
WITH marked AS (
    SELECT id, timestamp,
           CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) < 60 THEN 0 ELSE 1 END AS begins
    FROM readings),
numbered AS (
    SELECT id, timestamp,
           sum(begins) OVER (PARTITION BY id ORDER BY timestamp, begins DESC ROWS UNBOUNDED PRECEDING) AS number
    FROM marked)
SELECT id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings
FROM numbered GROUP BY id, number
"""

HOURLY_SUMMARY_SQL = f"""
WITH distinct_readings AS (SELECT DISTINCT id, timestamp, temperature FROM ({PARSED_READINGS_SQL})),
finite AS (
    SELECT id, timestamp // 3600 * 3600 AS hour,
           CASE WHEN {_is_number_sql('temperature')} AND abs(temperature) <> 'inf'::DOUBLE THEN temperature END AS t
    FROM distinct_readings)
SELECT id, make_timestamp(hour * 1000000) AS hour_start, count(*) AS readings, min(t) AS min_temperature,
       max(t) AS max_temperature, avg(t) AS avg_temperature
FROM finite GROUP BY id, hour
"""

# Lines are judged by arrival hours: the newest time of all hours before the last one, minus 5 s.
HOURLY_WATERMARK_WINDOWS_SQL = f"""
WITH lines AS (
    SELECT line_id, key, ts_ms, epoch_ms(received_at) // 3600000 AS hour
    FROM event_lines LEFT JOIN ({PARSED_KEYED_EVENTS_SQL}) USING (line_id)),
hours AS (SELECT hour, max(ts_ms) AS newest FROM lines GROUP BY hour),
judged AS (
    SELECT hour, greatest(coalesce(max(newest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 0)
                          - 5000, 0) AS watermark
    FROM hours),
kept AS (
    SELECT key, line_id, ts_ms, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS start
    FROM lines JOIN judged USING (hour)
    WHERE abs(ts_ms) < 9223372036854770 AND ts_ms - (ts_ms % 5000 + 5000) % 5000 + 5000 > watermark)
SELECT key, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 5000) * 1000) AS window_end,
       arg_min(line_id, (ts_ms, line_id)) AS line_id, min(ts_ms) AS ts_ms
FROM kept GROUP BY key, start
"""

FREEZING_EPISODES_SQL = f"""
WITH seconds AS (
    SELECT id, timestamp, min(temperature) AS t, min(temperature) < 32.0 AS freezing
    FROM readings WHERE temperature IS NOT NULL AND {_is_number_sql('temperature')} GROUP BY id, timestamp),
marked AS (
    SELECT *, lead(timestamp) OVER w AS next_time,
           CASE WHEN freezing AND NOT coalesce(lag(freezing) OVER w, false) THEN 1 ELSE 0 END AS begins
    FROM seconds WINDOW w AS (PARTITION BY id ORDER BY timestamp)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY timestamp) AS number FROM marked)
SELECT id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, arg_max(coalesce(next_time, -1), timestamp) AS after,
       CASE WHEN after >= 0 THEN after END AS recovered_at, min(t) AS min_temperature
FROM numbered WHERE freezing GROUP BY id, number
"""

WINDOW_CORRECTIONS_SQL = f"""
SELECT id, window_start, window_end, published.min_temperature AS published_min, corrected.min_temperature AS corrected_min
FROM ({SLIDING_MIN_OFFSET_SQL}) corrected
LEFT JOIN ({_on_time_min_sql("SELECT * FROM readings", "seq", 1000)}) published USING (id, window_start, window_end)
WHERE CAST(published.min_temperature AS VARCHAR) IS DISTINCT FROM CAST(corrected.min_temperature AS VARCHAR)
"""

BUSIEST_KEYS_SQL = f"""
WITH starts AS (
    SELECT key, (ts_ms - (ts_ms % 300000 + 300000) % 300000) // 1000 - 300 * back AS start
    FROM ({PARSED_KEYED_EVENTS_SQL}), range(12) AS backs(back) WHERE abs(ts_ms) < 9007199254740992),
counts AS (SELECT start, key, count(*) AS events FROM starts GROUP BY start, key)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 3600) * 1000000) AS window_end,
       row_number() OVER (PARTITION BY start ORDER BY events DESC, key) AS rank, key, events
FROM counts QUALIFY rank <= 3
"""
