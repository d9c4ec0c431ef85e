"""Message jobs over a folder of tables: shaping outgoing messages and reporting deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.operators import incidents, messages
from riverkit.session import work_path
from riverkit.sources import decoded_records, read_table

# Send time used when a job must be repeatable: 2026-03-02 12:00:00 UTC in epoch milliseconds.
FIXED_CLOCK_MS = 1_772_452_800_000


def encode_messages(spark: SparkSession, folder: str, topic: str = "test") -> DataFrame:
    """Keyed demo messages, one per reading: key ``<seq>``, value ``message_<seq>``."""
    return messages.encode_messages(read_table(spark, folder, "readings"), topic)


def stamp_messages(spark: SparkSession, folder: str, clock_ms: int = FIXED_CLOCK_MS) -> DataFrame:
    """Topic records re-sent with the send time stamped in front of each value."""
    records = read_table(spark, folder, "topic_records")
    return messages.stamp_messages(records, clock_ms).select("topic", "partition", "offset", "key", "value")


def delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgements counted as successes and errors."""
    return messages.delivery_counts(read_table(spark, folder, "send_receipts"))


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each successful send landed: ``partition---offset``."""
    return messages.delivery_receipts(read_table(spark, folder, "send_receipts"))


def delivery_report_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: successes, errors and messages given up."""
    return messages.delivery_report_per_topic(read_table(spark, folder, "send_receipts"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledged messages beside what the topics hold: lost, stored despite an error, or twice."""
    return messages.delivery_audit(
        read_table(spark, folder, "send_receipts"), read_table(spark, folder, "topic_records")
    )


def alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every freezing alert with the last reading of its sensor to arrive before it."""
    return incidents.alert_context(read_table(spark, folder, "topic_records"))


def message_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour, how long stamped messages took to reach the topic."""
    return messages.message_delay_report(read_table(spark, folder, "topic_records"))


def published_readings(
    spark: SparkSession, folder: str, topic: str = "test", write: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """One message per reading, stamped with its send time and published: ``(topic, key, value)``.

    ``write`` sends the messages, such as ``lambda x: messages.publish(x, servers)``. By default they are
    written as files under the shared folder and read back. The number that was sent is written
    beside them, as ``sent``, when the last one is out.
    """
    path = work_path(spark, "published")
    readings = read_table(spark, folder, "readings")
    outgoing = messages.encode_messages(readings, topic, keep=["received_at"])
    outgoing = messages.stamp_messages(outgoing, F.unix_millis("received_at")).drop("received_at")
    sent = messages.counted_write(outgoing, write or (lambda rows: rows.write.parquet(f"{path}/messages")))
    spark.createDataFrame([(topic, sent)], "topic string, sent long").coalesce(1).write.json(f"{path}/sent")
    return outgoing if write else spark.read.schema(outgoing.schema).parquet(f"{path}/messages")


def assign_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The partition chosen for re-sending every topic record (always 0)."""
    records = read_table(spark, folder, "topic_records").withColumnRenamed("partition", "source_partition") \
        .withColumnRenamed("offset", "source_offset")
    return messages.assign_partition(records).select("topic", "source_partition", "source_offset", "partition")


def readings_to_topic(
    spark: SparkSession, folder: str, topic: str = "test", write: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Every reading published as a keyless string message ``id,timestamp,temperature``. ``write`` sends the
    messages, as in :func:`published_readings`; by default they are written as files."""
    outgoing = messages.readings_to_topic(read_table(spark, folder, "readings"), topic)
    path = work_path(spark, "topic")
    messages.counted_write(outgoing, write or (lambda rows: rows.write.parquet(path)))
    return outgoing if write else spark.read.schema(outgoing.schema).parquet(path)


def topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the sensor-readings topic."""
    return messages.topic_readings(read_table(spark, folder, "topic_records"), "sensor-readings")


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Records and offset range per topic and partition."""
    return messages.topic_partition_progress(read_table(spark, folder, "topic_records"))


def topic_records_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with key and value as text, plus its metadata."""
    return decoded_records(read_table(spark, folder, "topic_records"))


# SQL (DuckDB dialect, tables as views under their names) restating what the jobs return.

ENCODED_MESSAGES_SQL = """
SELECT 'test' AS topic, CAST(seq AS VARCHAR) AS key, 'message_' || CAST(seq AS VARCHAR) AS value FROM readings
"""

DELIVERY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE "offset" IS NOT NULL) AS success,
       count(*) FILTER (WHERE "offset" IS NULL) AS error
FROM send_receipts
"""

DELIVERY_RECEIPTS_SQL = """
SELECT msg_key, coalesce(CAST("partition" AS VARCHAR), 'null') || '---' || CAST("offset" AS VARCHAR) AS receipt
FROM send_receipts WHERE "offset" IS NOT NULL
"""

DELIVERY_REPORT_SQL = """
WITH per_key AS (
    SELECT topic, msg_key,
           count(*) FILTER (WHERE "offset" IS NOT NULL) AS ok,
           count(*) FILTER (WHERE "offset" IS NULL) AS failed
    FROM send_receipts GROUP BY topic, msg_key)
SELECT topic, sum(ok)::BIGINT AS success, sum(failed)::BIGINT AS error,
       count(*) FILTER (WHERE ok = 0) AS given_up
FROM per_key GROUP BY topic
"""

ASSIGNED_PARTITIONS_SQL = """
SELECT topic, "partition" AS source_partition, "offset" AS source_offset, 0 AS "partition" FROM topic_records
"""

DELIVERY_AUDIT_SQL = """
WITH sent AS (SELECT topic, msg_key, bool_or("offset" IS NOT NULL) AS acknowledged FROM send_receipts GROUP BY topic, msg_key),
     stored AS (SELECT topic, key, count(*) AS records FROM topic_records WHERE key IS NOT NULL GROUP BY topic, key)
SELECT sent.topic, msg_key, acknowledged, coalesce(records, 0) AS records
FROM sent LEFT JOIN stored ON sent.topic = stored.topic AND encode(msg_key) = stored.key
"""

MESSAGE_DELAYS_SQL = """
WITH stamped AS (
    SELECT topic, date_trunc('hour', "timestamp") AS hour_start,
           epoch_us("timestamp") // 1000 - CAST(decode(value[1:13]) AS BIGINT) AS delay
    FROM topic_records WHERE regexp_matches(hex(value), '^(3[0-9]){13}2C'))
SELECT topic, hour_start, count(*) AS messages, max(delay) AS max_delay_ms, quantile_disc(delay, 0.99) AS p99_delay_ms
FROM stamped GROUP BY topic, hour_start
"""

PUBLISHED_READINGS_SQL = """
SELECT 'test' AS topic, CAST(seq AS VARCHAR) AS key, epoch_us(received_at) // 1000 || ',message_' || seq AS value FROM readings
"""

PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_records GROUP BY topic, "partition"
"""
