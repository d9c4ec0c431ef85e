"""Strict number parsing and JVM-style number printing, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optional sign and ASCII decimal digits: the accepted shape of an integer field.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An optional sign, digits with an optional point and fraction (at least one digit overall),
# and an optional exponent: the accepted shape of a decimal number field.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spelled-out specials accepted for a double, with optional sign, any case.
SPECIAL_PATTERN = r"(?i)\A([+-]?)(nan|infinity|inf)\z"


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from an already-trimmed field, or null when it does not parse."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Signed 32-bit integer from an already-trimmed field, or null when it does not parse."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double from an already-trimmed field, or null when it does not parse.

    Accepts decimal numbers with an optional exponent, and NaN, Infinity or inf with an
    optional sign in any case. Hex floats and type suffixes are rejected.
    """
    special = F.lower(F.regexp_extract(text, SPECIAL_PATTERN, 2))
    negative = F.regexp_extract(text, SPECIAL_PATTERN, 1) == F.lit("-")
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(special == F.lit("nan"), F.lit(float("nan")))
        .when((special != F.lit("")) & negative, F.lit(float("-inf")))
        .when(special != F.lit(""), F.lit(float("inf")))
    )


def _mantissa_digits(java_text: Column) -> Column:
    """Digit characters before any exponent: at least the significant digits. String
    functions only (no regular expression), as this runs on every printed value."""
    return F.length(F.translate(F.substring_index(java_text, "E", 1), "-.", ""))


def _java_layout(sign: Column, digits: Column, exp: Column) -> Column:
    """Lay out significant digits and a decimal exponent the way Double.toString does.

    Plain notation for 1E-3 <= |x| < 1E7, otherwise computerized scientific notation;
    always at least one digit after the point.
    """
    one = F.lit(1)
    padded = F.rpad(digits, F.greatest(F.length(digits), exp + one), F.lit("0"))
    whole = padded.substr(one, exp + one)
    rest = padded.substr(exp + F.lit(2), F.lit(64))
    plain_large = F.concat(whole, F.lit("."), F.when(rest == F.lit(""), F.lit("0")).otherwise(rest))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - one), digits)
    tail = digits.substr(F.lit(2), F.lit(64))
    scientific = F.concat(
        digits.substr(one, one), F.lit("."),
        F.when(tail == F.lit(""), F.lit("0")).otherwise(tail),
        F.lit("E"), exp.cast("string"),
    )
    body = (
        F.when((exp >= 0) & (exp < 7), plain_large)
        .when((exp < 0) & (exp >= -3), plain_small)
        .otherwise(scientific)
    )
    return F.concat(sign, body)


def _rebuilt_shortest(col: Column) -> Column:
    """Shortest round-trip digits from 15-, 16- and 17-digit forms, laid out the JVM way.

    The JVM formatter rounds from its own digit string, so each length is tried both as
    formatted and as the next longer form cut short; the first that reads back exactly wins.
    Null when none does. Intermediate values are bound once through lambda arguments, since
    this path is evaluated without generated code.
    """
    f15, f16, f17 = (F.format_string(f"%.{p}e", col) for p in (14, 15, 16))
    forms = [f15, F.regexp_replace(f16, "[0-9]e", "e"), f16, F.regexp_replace(f17, "[0-9]e", "e"), f17]
    # Tried in order and only as far as needed; most values stop at the first or third form.
    chosen_case = F.when(forms[0].try_cast("double") == col, forms[0])
    for form in forms[1:]:
        chosen_case = chosen_case.when(form.try_cast("double") == col, form)
    pattern = r"^(-?)([0-9])\.([0-9]*)e([+-][0-9]+)$"

    def parts(c: Column) -> Column:
        return F.struct(
            F.regexp_extract(c, pattern, 1).alias("sign"),
            F.concat(
                F.regexp_extract(c, pattern, 2),
                F.regexp_replace(F.regexp_extract(c, pattern, 3), "0+$", ""),
            ).alias("digits"),
            F.regexp_extract(c, pattern, 4).try_cast("int").alias("exp"),
        )

    def lay_out(chosen: Column) -> Column:
        laid_out = F.transform(F.array(parts(chosen)), lambda t: _java_layout(t["sign"], t["digits"], t["exp"]))[0]
        return F.when(chosen.rlike(pattern), laid_out)

    return F.transform(F.array(chosen_case), lay_out)[0]


def jvm_double_text(col: Column) -> Column:
    """A double as the JVM prints it, with the shortest digits that read back to the same value.

    ``NaN``, ``Infinity``, ``-Infinity``, ``0.0`` and ``-0.0`` are spelled out; null stays null.
    Spark's cast already prints in JVM layout, and when that text has at most 15 significant
    digits it is the shortest (two different decimals of 15 or fewer digits never name the
    same double). Only longer texts are rebuilt; that rare path runs inside a higher-order
    function, which keeps the generated code of the common path small.
    """
    java_text = col.cast("string")
    mantissa = F.substring_index(java_text, "E", 1)
    # A fraction ending in 0 after its first digit would be a non-minimal form; drop the zeros.
    untidy = mantissa.endswith("0") & ~mantissa.endswith(".0")
    tidy = F.when(untidy, F.regexp_replace(
        F.regexp_replace(java_text, r"(\.[0-9]*?)0+(E|$)", "$1$2"), r"\.(E|$)", ".0$1"
    )).otherwise(java_text)
    rebuilt = F.transform(F.array(col), _rebuilt_shortest)[0]
    special = F.isnan(col) | (col == F.lit(float("inf"))) | (col == F.lit(float("-inf"))) | (col == F.lit(0.0))
    return (
        F.when(col.isNull() | special, java_text)
        .when(_mantissa_digits(java_text) <= F.lit(15), tidy)
        .otherwise(F.coalesce(rebuilt, tidy))
    )
