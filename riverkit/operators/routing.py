"""Routing: tagging readings, selecting branches, merging differently shaped branches, and
side outputs.

Spark orders NaN above every number, so ``NaN > 30`` is true there while it is false on the
JVM's primitive comparison; every predicate here excludes NaN explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

HIGH, LOW = "high", "low"
WARNING, HEALTHY = "warning", "healthy"
# Readings below this temperature alert.
FREEZING = 32.0
# Alert text prefix for freezing readings, followed by the sensor id.
FREEZING_PREFIX = "freezing alert for "


def is_above(col: Column, threshold: float) -> Column:
    """``col > threshold`` with NaN and null false."""
    return F.coalesce((col > F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def is_below(col: Column, threshold: float) -> Column:
    """``col < threshold`` with NaN and null false."""
    return F.coalesce((col < F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def tag_by_threshold(readings: DataFrame, threshold: float = 30.0, temp_col: str = "temperature") -> DataFrame:
    """Add ``tag``: 'high' when the temperature is strictly above ``threshold``, else 'low'.

    Rows without a temperature are left out; NaN is 'low'.
    """
    t = F.col(temp_col)
    return readings.where(t.isNotNull()).withColumn(
        "tag", F.when(is_above(t, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    )


def select_tags(tagged: DataFrame, tags: Iterable[str]) -> DataFrame:
    """The branch of one tag, or the bag union of several; a row is never repeated."""
    return tagged.where(F.col("tag").isin(list(dict.fromkeys(tags))))


def merge_status(high: DataFrame, low: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Union the high branch as 'warning' and the low branch as 'healthy', without matching keys."""
    keep = ["seq"] if keep is None else keep
    cols = [*keep, "id", "temperature"]
    return high.select(*cols, F.lit(WARNING).alias("status")).unionByName(
        low.select(*cols, F.lit(HEALTHY).alias("status"))
    )


def freezing_alert_message(id_col: Column) -> Column:
    return F.concat(F.lit(FREEZING_PREFIX), id_col)


def freezing_alerts(
    readings: DataFrame, threshold: float = FREEZING, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(main, side)``: every reading unchanged, and an alert for each one strictly below
    ``threshold`` (null and NaN never alert; negative infinity does)."""
    keep = ["seq"] if keep is None else keep
    side = readings.where(is_below(F.col("temperature"), threshold)).select(
        *keep, "id", freezing_alert_message(F.col("id")).alias("message")
    )
    return readings, side


def divert_alerts(
    readings: DataFrame, threshold: float = FREEZING, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(main, side)`` split exclusively: alerting readings leave the main output."""
    keep = ["seq"] if keep is None else keep
    alerting = is_below(F.col("temperature"), threshold)
    side = readings.where(alerting).select(*keep, "id", freezing_alert_message(F.col("id")).alias("message"))
    return readings.where(~alerting), side


def deliver(df: DataFrame, routes: dict[str, Column], path: str, mode: str = "error") -> dict[str, DataFrame]:
    """Write each row to every output whose condition it meets, in one pass over ``df``, and return the
    outputs by name. They are folders under ``path``, by default a new one."""
    names = F.filter(F.array(*[F.when(meets, F.lit(name)) for name, meets in routes.items()]), lambda x: x.isNotNull())
    df.select("*", F.explode(names).alias("output")).write.mode(mode).partitionBy("output").parquet(path)
    written = df.sparkSession.read.schema(T.StructType([*df.schema, T.StructField("output", T.StringType())])).parquet(path)
    return {name: written.where(F.col("output") == name).drop("output") for name in routes}
