"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# As many rows of a few numbers take about 100 MB in each executor.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A checkpointed table, sent to every executor in joins if it has at most ``limit`` rows. A longer
    one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= limit else df
