"""Projections and filters written as expression strings, and streams viewed as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def select_where(df: DataFrame, projection: str, condition: str) -> DataFrame:
    """Relational projection and filter given as expression strings, e.g.
    ``select_where(students, 'uid,name,age', 'age=25')``. Catalyst pushes the filter into
    the source when it can."""
    exprs = [e.strip() for e in projection.split(",") if e.strip()]
    return df.selectExpr(*exprs).where(condition)


def project_fields(df: DataFrame, *cols: str, **constants) -> DataFrame:
    """Narrow to ``cols`` and attach constant columns."""
    return df.select(*cols, *[F.lit(v).alias(k) for k, v in constants.items()])


def stream_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` (batch or stream) as a view and return it as a table; a query on a
    streaming view is itself a stream, emitted in append mode."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
