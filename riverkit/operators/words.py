"""Word operators: tokenizing at single blanks, batch counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riverkit.functions import blank_tokens
from riverkit.plans import OrderRanges, RunningSum, order_ranges, ordered_scan


def tokenize(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``(*keep, pos, word)``, ``pos`` 0-based within its line.

    Splits at every blank (U+0020) with JVM split rules: empty tokens from leading or doubled
    blanks are kept, trailing blanks are ignored, an empty line gives one empty token and a
    line of blanks only gives none. Case, punctuation and other white space stay in tokens.
    """
    keep = ["line_id"] if keep is None else keep
    return lines.select(*keep, F.posexplode(blank_tokens(F.col(value_col))).alias("pos", "word"))


def drop_empty(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Remove empty tokens; other rows (and their positions) are unchanged."""
    return tokens.where(F.col(word_col) != F.lit(""))


def word_count(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word (the empty word included): ``(word, count)``.

    A plain grouped count: partial aggregation on the map side absorbs frequent words.
    """
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    tokens: DataFrame,
    order: tuple[str, str] = ("line_id", "pos"),
    ranges: OrderRanges | None = None,
) -> DataFrame:
    """For every token occurrence, the number of occurrences of its word so far, in order.

    Frequent words would put all their rows on one task under a per-word window, so the
    count runs in two levels over ranges of the line order (see :mod:`riverkit.plans.ordered`).
    """
    if ranges is None:
        ranges = order_ranges(tokens, order[0])
    scanned = ordered_scan(
        tokens, ["word"], list(order), ranges, [RunningSum("count", F.lit(1).cast("long"))]
    )
    return scanned.select(*order, "word", F.col("count").cast("long").alias("count"))
