"""Queries on the project's tables compared with the SQL that states their results."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from riverkit.jobs import messages, sensors, text
from riverkit.streaming import jobs as streams

TABLES = ["readings", "reading_lines", "event_lines", "word_lines", "student_lines",
          "topic_records", "send_receipts", "temperatures"]

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (sensors.parse_readings, sensors.PARSED_READINGS_SQL),
    (sensors.reading_line_quarantine, sensors.BAD_READING_LINES_SQL),
    (sensors.parse_keyed_events, sensors.PARSED_KEYED_EVENTS_SQL),
    (sensors.parse_students, sensors.PARSED_STUDENTS_SQL),
    (sensors.tag_by_threshold, sensors.TAGGED_READINGS_SQL),
    (sensors.temperature_jumps, sensors.TEMPERATURE_JUMPS_SQL),
    (sensors.temperature_jumps_seeded, sensors.TEMPERATURE_JUMPS_SEEDED_SQL),
    (sensors.temperature_upsert, sensors.TEMPERATURE_UPSERT_SQL),
    (sensors.dedupe_readings, sensors.DEDUPED_READINGS_SQL),
    (sensors.sliding_max, sensors.SLIDING_MAX_SQL),
    (sensors.tumbling_min_by, sensors.TUMBLING_MIN_BY_SQL),
    (sensors.drop_late, sensors.LATE_KEYED_EVENTS_SQL),
    (sensors.keyed_event_window_job, sensors.ON_TIME_KEYED_WINDOWS_SQL),
    (sensors.late_readings, sensors.LATE_READINGS_SQL),
    (sensors.ascending_window_min, sensors.ASCENDING_WINDOW_MIN_SQL),
    (sensors.sensor_window_minimum, sensors.LINE_WINDOW_MIN_SQL),
    (messages.delivery_report_per_topic, messages.DELIVERY_REPORT_SQL),
    (messages.delivery_audit, messages.DELIVERY_AUDIT_SQL),
    (messages.message_delay_report, messages.MESSAGE_DELAYS_SQL),
    (messages.published_readings, messages.PUBLISHED_READINGS_SQL),
    (sensors.sensor_sessions, sensors.SESSIONS_SQL),
    (sensors.sensor_hourly_summary, sensors.HOURLY_SUMMARY_SQL),
    (sensors.freezing_episodes, sensors.FREEZING_EPISODES_SQL),
    (sensors.window_corrections, sensors.WINDOW_CORRECTIONS_SQL),
    (sensors.busiest_keys, sensors.BUSIEST_KEYS_SQL),
    (streams.keyed_event_window_stream, sensors.HOURLY_WATERMARK_WINDOWS_SQL),
    (streams.keyed_event_window_job, sensors.ON_TIME_KEYED_WINDOWS_SQL),
    (streams.sensor_window_stream_job, sensors.LINE_WINDOW_MIN_SQL),
    (streams.jump_alert_stream_job, sensors.LINE_TEMPERATURE_JUMPS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = os.path.join(data_dir, folder_name)
    df = job(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in df.columns]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    assert got == want
