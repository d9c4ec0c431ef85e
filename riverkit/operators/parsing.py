"""Turn raw text lines into typed tables, with bad lines kept apart.

Each parser is a column projection (split, get, trim, checked casts), so it runs inside
whole-stage code generation on batch and streaming DataFrames alike. A line either yields a
typed row or is *bad*; ``quarantine_*`` returns exactly the bad lines, unchanged, so good and
bad lines together are always the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverkit.functions import field, jvm_trim, parse_double, parse_int, parse_long, split_fields

_OK = "__parsed_ok"


def _reading_columns(value: Column) -> tuple[Column, Column, Column]:
    fields = split_fields(value, ",")
    # A line needs three fields once trailing empty fields are dropped; fields past the third
    # are ignored. A valid temperature is non-empty, so it alone proves the third field.
    raw_temp = field(fields, 2)
    sensor = jvm_trim(field(fields, 0))
    ts = parse_long(jvm_trim(field(fields, 1)))
    temp = parse_double(jvm_trim(raw_temp))
    return sensor, ts, temp


def reading_fields(value: Column) -> tuple[Column, Column, Column, Column]:
    """``(id, timestamp, temperature, ok)`` parsed from a raw ``id, epoch_seconds, temperature`` line."""
    sensor, ts, temp = _reading_columns(value)
    ok = sensor.isNotNull() & ts.isNotNull() & temp.isNotNull()
    return sensor, ts, temp, F.coalesce(ok, F.lit(False))


def _with_reading_parse(lines: DataFrame, value_col: str) -> DataFrame:
    sensor, ts, temp, ok = reading_fields(F.col(value_col))
    return lines.select(
        "*", sensor.alias("__id"), ts.alias("__ts"), temp.alias("__temp"), ok.alias(_OK)
    )


def parse_readings(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Good lines as ``(*keep, id, timestamp, temperature)``; ``keep`` defaults to ``line_id``.

    Fields split at commas (no quoting), are trimmed of U+0000..U+0020, and must parse
    strictly: the timestamp as a signed 64-bit integer, the temperature as a decimal number
    or NaN/Infinity/inf. Bad lines are left out (see :func:`quarantine_readings`).
    """
    keep = ["line_id"] if keep is None else keep
    parsed = _with_reading_parse(lines, value_col).where(F.col(_OK))
    return parsed.select(
        *keep,
        F.col("__id").alias("id"), F.col("__ts").alias("timestamp"), F.col("__temp").alias("temperature"),
    )


def quarantine_readings(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The lines :func:`parse_readings` rejects, unchanged: ``(*keep, value)``."""
    keep = ["line_id"] if keep is None else keep
    parsed = _with_reading_parse(lines, value_col).where(~F.col(_OK))
    return parsed.select(*keep, value_col)


def keyed_event_fields(value: Column) -> tuple[Column, Column]:
    """``(key, ts_ms)`` from a raw ``key,epoch_millis`` line, untrimmed; ts_ms null when bad."""
    fields = split_fields(value, ",")
    return field(fields, 0), parse_long(field(fields, 1))


def parse_keyed_events(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Good ``key,millis`` lines as ``(*keep, key, ts_ms)``; nothing is trimmed.

    The key is the first field exactly (blanks and case count); the time must be a signed
    64-bit integer with no blanks. Implausible values (seconds, negatives) are kept as given.
    """
    keep = ["line_id"] if keep is None else keep
    key, ts = keyed_event_fields(F.col(value_col))
    return lines.select(*keep, key.alias("key"), ts.alias("ts_ms")).where(F.col("ts_ms").isNotNull())


def student_fields(value: Column) -> tuple[Column, Column, Column, Column]:
    fields = split_fields(value, ",")
    uid = parse_long(jvm_trim(field(fields, 0)))
    name = jvm_trim(field(fields, 1))
    age = parse_int(jvm_trim(field(fields, 2)))
    ok = F.coalesce(uid.isNotNull() & name.isNotNull() & age.isNotNull(), F.lit(False))
    return uid, name, age, ok


def parse_students(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Good ``uid,name,age`` lines as ``(*keep, uid, name, age)``, fields trimmed.

    uid is a signed 64-bit integer, age a signed 32-bit integer, name any text (possibly
    empty). A header line, a short line or a non-integer field makes the line bad.
    """
    keep = ["line_id"] if keep is None else keep
    uid, name, age, ok = student_fields(F.col(value_col))
    return lines.select(*keep, uid.alias("uid"), name.alias("name"), age.alias("age"), ok.alias(_OK)) \
        .where(F.col(_OK)).drop(_OK)
