"""Column functions for raw text: JVM-style trimming, splitting and token rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters U+0000 through U+0020: what the JVM's String.trim strips from both ends.
JVM_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def jvm_trim(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends; other white space (tab excepted) stays.

    Spark's ``trim`` strips only the blank, so tabs and control characters would survive.
    """
    return F.btrim(col, F.lit(JVM_TRIM_CHARS))


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` keeping all fields (no quoting); callers read fields with ``get``."""
    return F.split(col, _regex_quote(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field or null when the line is too short."""
    return F.get(fields, index)


def blank_tokens(col: Column) -> Column:
    """Tokens of a line split at single blanks (U+0020), with JVM ``split(" ")`` rules.

    An empty line gives one empty token, a line of blanks only gives none, otherwise trailing
    blanks are ignored and every other blank ends a token, so leading or doubled blanks give
    empty tokens. Tabs and other characters belong to tokens.
    """
    stripped = F.rtrim(col)
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)
