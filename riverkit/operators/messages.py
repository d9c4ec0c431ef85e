"""Producer-side message shaping and delivery reports over DataFrames of messages.

Per-record client hooks (interceptors, partitioners, send callbacks) become column
expressions over a DataFrame of messages; an interceptor chain is a chain of
``DataFrame.transform`` calls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, functions as F

from riverkit.functions import jvm_double_text, utf8_text
from riverkit.operators.percentiles import exact_percentile
from riverkit.operators.parsing import reading_fields

# Prefix of the demo message value, followed by the message number.
MESSAGE_PREFIX = "message_"
# Separator between partition and offset in a delivery receipt.
RECEIPT_SEPARATOR = "---"


def encode_messages(
    df: DataFrame, topic: str = "test", number: str = "seq", keep: Sequence[str] = ()
) -> DataFrame:
    """``(*keep, topic, key, value)``: key is the row number as text, value ``message_<n>``."""
    key = F.col(number).cast("string")
    return df.select(
        *keep,
        F.lit(topic).alias("topic"), key.alias("key"), F.concat(F.lit(MESSAGE_PREFIX), key).alias("value")
    )


def stamp_value(value: Column, clock_ms: Column) -> Column:
    """``<epoch ms>,<value>``, with ``null`` spelled out for a missing value."""
    return F.concat(clock_ms.cast("string"), F.lit(","), F.coalesce(value, F.lit("null")))


def stamp_messages(messages: DataFrame, clock_ms: int | Column | None = None) -> DataFrame:
    """Rewrite ``value`` as the send time in epoch milliseconds, a comma and the old value.

    ``clock_ms`` is fixed for a run; by default the query's current time. Binary keys and
    values are decoded as UTF-8 first. Every other column (headers, the record's own
    timestamp) is left unchanged.
    """
    if clock_ms is None:
        clock = F.unix_millis(F.current_timestamp())
    elif isinstance(clock_ms, Column):
        clock = clock_ms
    else:
        clock = F.lit(int(clock_ms))
    out = messages
    for c in ("key", "value"):
        if dict(messages.dtypes).get(c) == "binary":
            out = out.withColumn(c, utf8_text(F.col(c)))
    return out.withColumn("value", stamp_value(F.col("value"), clock))


def assign_partition(messages: DataFrame, partitioner: Column | None = None) -> DataFrame:
    """Set the ``partition`` each message is sent to; the default partitioner always picks 0.
    The Kafka sink honours a ``partition`` column."""
    return messages.withColumn("partition", F.lit(0) if partitioner is None else partitioner)


def reading_message(readings: DataFrame) -> Column:
    """``id,timestamp,temperature`` with the temperature printed as the JVM prints a double."""
    return F.concat(
        F.col("id"), F.lit(","), F.col("timestamp").cast("string"), F.lit(","),
        F.coalesce(jvm_double_text(F.col("temperature")), F.lit("null")),
    )


def readings_to_topic(readings: DataFrame, topic: str = "test", keep: list[str] | None = None) -> DataFrame:
    """Readings as keyless string messages: ``(*keep, topic, value)``."""
    keep = ["seq"] if keep is None else keep
    return readings.select(*keep, F.lit(topic).alias("topic"), reading_message(readings).alias("value"))


def topic_readings(records: DataFrame, topic: str = "sensor-readings", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a topic's values as reading lines: ``(*keep, partition, offset, id, timestamp, temperature)``.

    Null values and values that do not parse are left out (see :func:`topic_reading_rejects`).
    """
    text = utf8_text(F.col("value"))
    sensor, ts, temp, ok = reading_fields(text)
    return records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()).select(
        *keep, "partition", "offset", sensor.alias("id"), ts.alias("timestamp"), temp.alias("temperature"), ok.alias("__ok")
    ).where("__ok").drop("__ok")


def topic_reading_rejects(records: DataFrame, topic: str = "sensor-readings") -> DataFrame:
    """The topic's records whose value does not parse as a reading, for quarantine."""
    _, _, _, ok = reading_fields(utf8_text(F.col("value")))
    return records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull() & ~ok)


def delivery_counts(receipts: DataFrame) -> DataFrame:
    """One row: ``success`` (acknowledgements with an offset) and ``error`` (without)."""
    return receipts.agg(
        F.count_if(F.col("offset").isNotNull()).alias("success"),
        F.count_if(F.col("offset").isNull()).alias("error"),
    )


def delivery_receipts(receipts: DataFrame) -> DataFrame:
    """``(msg_key, receipt)`` for successful sends, receipt ``<partition>---<offset>``."""
    return receipts.where(F.col("offset").isNotNull()).select(
        "msg_key",
        F.concat(
            F.coalesce(F.col("partition").cast("string"), F.lit("null")),
            F.lit(RECEIPT_SEPARATOR),
            F.col("offset").cast("string"),
        ).alias("receipt"),
    )


def delivery_report_per_topic(receipts: DataFrame) -> DataFrame:
    """Per topic: successes, errors and messages never delivered (``given_up``).

    Two combinable aggregations: per (topic, key) first, then per topic, so a busy topic
    is pre-aggregated on the map side at both levels.
    """
    per_key = receipts.groupBy("topic", "msg_key").agg(
        F.count_if(F.col("offset").isNotNull()).alias("ok"),
        F.count_if(F.col("offset").isNull()).alias("failed"),
    )
    return per_key.groupBy("topic").agg(
        F.sum("ok").cast("long").alias("success"),
        F.sum("failed").cast("long").alias("error"),
        F.count_if(F.col("ok") == F.lit(0)).alias("given_up"),
    )


def delivery_audit(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Per topic and message key with a receipt: ``acknowledged``, whether any send of it succeeded, and
    ``records``, how many records of the topic have exactly the key's UTF-8 bytes.

    An acknowledged message without records is lost; one with several was stored more than once. Both
    sides are counted per key before they meet, so a key that repeats is one row in the join.
    """
    sent = receipts.groupBy("topic", "msg_key").agg(F.bool_or(F.col("offset").isNotNull()).alias("acknowledged"))
    stored = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    sent = sent.withColumn("key", F.encode("msg_key", "UTF-8"))
    return sent.join(stored, ["topic", "key"], "left").select(
        "topic", "msg_key", "acknowledged", F.coalesce("records", F.lit(0)).alias("records")
    )


def message_delays(records: DataFrame) -> DataFrame:
    """``(topic, hour_start, delay_ms)`` of every record whose value starts with a send time: 13 digits of
    epoch milliseconds and a comma. The delay runs from there to the record's own timestamp."""
    value = F.col("value").cast("string")
    sent = F.regexp_extract(value, "^([0-9]{13}),", 1)
    return records.where(sent != "").select(
        "topic", F.date_trunc("hour", "timestamp").alias("hour_start"),
        (F.unix_millis("timestamp") - sent.cast("long")).alias("delay_ms"),
    )


def message_delay_report(records: DataFrame, percent: int = 99) -> DataFrame:
    """Per topic and hour of arrival: ``messages`` with a send time, their largest delay, and the delay
    that ``percent`` % of them don't exceed."""
    delays = message_delays(records)
    keys = ["topic", "hour_start"]
    most = exact_percentile(delays, keys, "delay_ms", percent).withColumnRenamed("delay_ms", f"p{percent}_delay_ms")
    return delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.max("delay_ms").alias("max_delay_ms")
    ).join(most, keys)


def topic_partition_progress(records: DataFrame) -> DataFrame:
    """Per topic and partition: records read and the first and last offset."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def to_kafka_frame(messages: DataFrame) -> DataFrame:
    """Columns the Kafka sink reads: ``topic``, ``key``, ``value`` and optional ``partition``, ``headers``."""
    cols = [c for c in ("topic", "key", "value", "partition", "headers") if c in messages.columns]
    return messages.select(*cols)


def counted_write(messages: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write messages with ``write`` and return how many it took. Spark counts them on their way, so
    the number is that of the write itself. A send that fails for good fails the write."""
    sent = Observation("sent")
    write(messages.observe(sent, F.count(F.lit(1)).alias("messages")))
    return sent.get["messages"]


def publish(
    messages: DataFrame,
    bootstrap_servers: str,
    options: dict[str, str] | None = None,
):
    """Publish to Kafka with acknowledgement from all replicas and 3 retries by default.

    Works on batch and streaming DataFrames (the stream still needs ``checkpointLocation``
    and ``start()``). Needs the Kafka connector on the classpath.
    """
    settings = {"kafka.acks": "all", "kafka.retries": "3", **(options or {})}
    frame = to_kafka_frame(messages)
    writer = frame.writeStream if frame.isStreaming else frame.write
    writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in settings.items():
        writer = writer.option(k, v)
    return writer if frame.isStreaming else writer.save()
