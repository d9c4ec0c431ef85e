import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from riverkit.functions import blank_tokens, jvm_double_text, jvm_trim, parse_double, parse_long


def java_text(x: float) -> str:
    """Model printer: shortest round-trip digits in the JVM's layout."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if abs(x) == 5e-324:
        # The JVM prints the smallest subnormal with two digits.
        return ("-" if x < 0 else "") + "4.9E-324"
    mant, exp = format(Decimal(repr(x)), "e").split("e")
    exp = int(exp)
    neg = mant.startswith("-")
    digits = mant.lstrip("-").replace(".", "").rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            out = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            out = digits + "0" * (point - len(digits)) + ".0"
        else:
            out = digits[:point] + "." + digits[point:]
    else:
        out = digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
    return ("-" if neg else "") + out


def test_double_text_matches_shortest_jvm_layout(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-60, 90), 2) for _ in range(3000)]
    values += [rng.uniform(-1e3, 1e3) for _ in range(3000)]
    values += [10 ** rng.uniform(-8, 9) for _ in range(3000)]
    values += [0.0, -0.0, 1e7, 9999999.0, 0.001, 0.00099, 1e-4, 35.0, 100.0, 1e21, 123456789.0,
               float("nan"), float("inf"), float("-inf"), 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = df.select("d", jvm_double_text(F.col("d")).alias("s")).collect()
    bad = [(r.d, r.s, java_text(r.d)) for r in got if r.s != java_text(r.d)]
    assert bad == []


def test_null_double_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "d double")
    assert df.select(jvm_double_text(F.col("d"))).first()[0] is None


def test_strict_number_parsing(spark):
    cases = {
        "1": 1.0, "+5": 5.0, "-3.25": -3.25, "5.": 5.0, ".5": 0.5, "1e5": 1e5, "-1E-3": -0.001,
        ".": None, "1e": None, "0x10": None, "1.5d": None, "": None, "1.2.3": None, "abc": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_double(F.col("s")).alias("d")).collect()}
    assert got == cases
    specials = spark.createDataFrame([(s,) for s in ["NaN", "-nan", "inf", "-Infinity", "INF"]], "s string")
    out = [r.d for r in specials.select(parse_double(F.col("s")).alias("d")).collect()]
    assert math.isnan(out[0]) and math.isnan(out[1])
    assert out[2:] == [float("inf"), float("-inf"), float("inf")]
    longs = spark.createDataFrame([(s,) for s in ["12", "-7", " 7", "7.0", "9223372036854775808"]], "s string")
    assert [r.v for r in longs.select(parse_long(F.col("s")).alias("v")).collect()] == [12, -7, None, None, None]


def test_jvm_trim_keeps_other_white_space(spark):
    df = spark.createDataFrame([("\t\x00 a b   \n",)], "s string")
    assert df.select(jvm_trim(F.col("s"))).first()[0] == "a b  "


def test_blank_tokens_follow_jvm_split(spark):
    cases = {"a  b  ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a\tb c": ["a\tb", "c"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: list(r.t) for r in df.select("s", blank_tokens(F.col("s")).alias("t")).collect()}
    assert got == cases
