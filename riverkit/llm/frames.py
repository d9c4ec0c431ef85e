"""Column expressions and table helpers that the document operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from riverkit.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A hash relation of this many 64-bit keys takes about 50 MB on each executor.
BROADCAST_ROWS = 1_000_000

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of one byte per character take Spark's fast path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row. A function that loops over an array would
    otherwise compute it again for every element."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def id_remainder(key: Column, parts: int) -> Column:
    """``crc32`` of the id as text, modulo ``parts``: a split that never depends on the rows
    around it. A null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(parts))


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage there, so that
    several readers don't repeat the work and a lost executor doesn't lose it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def settled_lean(df: DataFrame) -> DataFrame:
    """``settled`` for steps that shuffle much: the step's shuffle files are removed as soon as it is
    done, and checkpoints that nothing refers to any more too, if the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``. Spark's cleaner learns of those when the
    driver collects garbage, which may otherwise take half an hour."""
    spark = df.sparkSession
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return settled(df.select("*"))  # a new plan, which takes the setting
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def sized(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A settled table of keys, broadcast in joins only if counted at ``limit`` rows or fewer;
    a longer one is left to a shuffled join."""
    return F.broadcast(keys) if keys.count() <= limit else keys
