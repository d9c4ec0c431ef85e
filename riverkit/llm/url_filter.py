"""Allow or block web addresses by written rules and, where none fits, by gradient-boosted trees.

The trees see only the form of an address: its length, depth, digits, entropy, parameters and how
often rules blocked its host's suffix. They learn from the addresses that the rules judge.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from riverkit.llm.frames import ascii_lower, settled, sized

ALLOW, BLOCK = "allow", "block"

# The trees are fitted on about this many judged addresses, drawn by a hash of the address.
MAX_TRAINING = 200_000

TREES, DEPTH = 20, 4

# Addresses that the whole collection's share of blocked ones counts for in a suffix's share.
PRIOR = 20

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_NEW = ["host", "path", "rule", "verdict"]


class Rule(NamedTuple):
    """``verdict`` for a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path after it. Both are empty where there is no ``://`` and for a null."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, _ADDRESS, 1)), F.regexp_extract(url, _ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null. Of equally long ones the first in
    order of text wins. One expression holds all rules: it suits lists written by hand."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda x: (-len(x.host + x.path), x.host + x.path))[::-1]:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        this = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, this).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.char_length(text)

    def part(letter: Column) -> Column:
        share = (size - F.char_length(F.replace(text, letter, F.lit("")))) / size
        return -share * F.log2(share)

    letters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(.)"), F.lit(1)))
    return F.aggregate(F.transform(letters, part), F.lit(0.0), lambda total, x: total + x)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the form of an address."""
    size = F.char_length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    digits = F.char_length(F.regexp_replace(url, "[^0-9]", ""))
    return {
        "length": size,
        "host_length": F.char_length(host),
        "labels": F.size(F.split(host, r"\.")),
        "hyphens": F.char_length(F.regexp_replace(host, "[^-]", "")),
        "depth": F.size(F.regexp_extract_all(path, F.lit("[^/]+"), F.lit(0))),
        "digit_ratio": F.when(size > 0, digits / size).otherwise(0.0),
        "entropy": entropy(url),
        "parameters": F.size(F.regexp_extract_all(query, F.lit("[^&]+"), F.lit(0))),
    }


def url_verdicts(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", max_training: int = MAX_TRAINING
) -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` (the longest that fits, such as ``net/``, else null)
    and ``verdict``: the rule's, else that of the trees.

    Every row gets a verdict, repeated ones and those without an address too. If the rules judge no
    address, or all alike, there is nothing to learn: the rest gets the only verdict met, or
    ``allow``. Columns of ``pages`` with the names of new ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    rest = [x for x in pages.columns if x not in _NEW]
    pages = pages.select(
        *rest, F.coalesce(url, F.lit("")).alias("__url"), host.alias("host"), path.alias("path"),
        F.substring_index(host, ".", -1).alias("__suffix"),
    ).withColumn("__found", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("__found.verdict") == BLOCK
    judged = pages.where(F.col("__found").isNotNull())
    suffixes = settled(judged.groupBy("__suffix").agg(F.count("*").alias("n"), F.count_if(blocked).alias("blocked")))
    total, bad = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    if not bad or bad == total:
        verdict = F.coalesce("__found.verdict", F.lit(BLOCK if bad else ALLOW))
        return pages.select(*rest, "host", "path", "__found.rule", verdict.alias("verdict"))

    rates = sized(suffixes.select(
        "__suffix", F.log1p("n").alias("__seen"),
        ((F.col("blocked") + PRIOR * bad / total) / (F.col("n") + PRIOR)).alias("__rate"),
    ))
    numbers = lexical_features(F.col("__url"), F.col("host"), F.col("path")) | {
        "suffix_rate": F.coalesce("__rate", F.lit(bad / total)), "suffix_seen": F.coalesce("__seen", F.lit(0.0)),
    }
    assembler = VectorAssembler(inputCols=[f"__{x}" for x in numbers], outputCol="__features")

    def described(rows: DataFrame) -> DataFrame:
        columns = [x.cast("double").alias(f"__{name}") for name, x in numbers.items()]
        return assembler.transform(rows.join(rates, "__suffix", "left").select("*", *columns))

    drawn = F.pmod(F.xxhash64("__url"), F.lit(1 << 30)) < int(min(1.0, max_training / total) * (1 << 30))
    examples = judged.where(drawn).dropDuplicates(["__url"])
    learner = GBTClassifier(
        featuresCol="__features", labelCol="__label", predictionCol="__blocked", maxIter=TREES, maxDepth=DEPTH, seed=7
    ).setRawPredictionCol("__raw").setProbabilityCol("__probability")
    trees = learner.fit(settled(described(examples).select("__features", blocked.cast("double").alias("__label"))))
    learned = F.when(F.col("__blocked") == 1, BLOCK).otherwise(ALLOW)
    return trees.transform(described(pages)).select(
        *rest, "host", "path", "__found.rule", F.coalesce("__found.verdict", learned).alias("verdict")
    )
