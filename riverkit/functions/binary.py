"""Column functions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))
