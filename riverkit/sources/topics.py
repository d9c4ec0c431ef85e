"""Message-topic sources in Spark's Kafka record schema.

Live topics need the Kafka connector on the classpath (``format('kafka')``). Topic snapshots
kept as files in the same schema are read the same way, so every job downstream of a topic
works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.functions import utf8_text
from riverkit.sources.tables import read_table, stream_table


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics``; progress lives in the stream's checkpoint, so a restart
    resumes after the last processed record."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_snapshot(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Topic records kept as a ``topic_records`` table in ``folder``."""
    if streaming:
        return stream_table(spark, folder, "topic_records")
    return read_table(spark, folder, "topic_records")


def decoded_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records with key and value as UTF-8 text (invalid bytes become U+FFFD), plus metadata."""
    if topics is not None:
        records = records.where(F.col("topic").isin(topics))
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """Values of one topic as text, the way a string-schema consumer sees them."""
    return records.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", utf8_text(F.col("value")).alias("value")
    )

