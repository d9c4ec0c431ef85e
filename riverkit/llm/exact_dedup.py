"""Exact duplicates: documents whose texts are the same bytes after lower-casing A-Z."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from riverkit.llm.frames import ascii_lower, settled, sized


def content_hash(body: Column) -> Column:
    """The first 128 bits of the text's SHA-256."""
    return F.unhex(F.substring(F.sha2(body, 256), 1, 32))


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: Callable[[Column], Column] = F.min,
    fingerprint: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """For every document, its group of equal texts and whether it is the one that stays.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased
    text). Rows are grouped by ``fingerprint`` and then by the bytes themselves, so texts whose
    fingerprints collide stay apart. Copies are counted before the shuffle: one row per distinct
    text leaves each task, however large its group is.

    A null text equals the empty text. ``keep`` picks the id that stays, the smallest by default;
    a group in which every id is null keeps its rows. Rows that repeat an id together with its
    text share one fate. Other columns are ignored; an empty table gives an empty result.
    """
    body = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("key"), body.alias("body"))
    groups = (
        rows.groupBy(fingerprint(F.col("body")).alias("print"), "body")
        .agg(F.count("*").alias("group_size"), keep("key").alias("keep_id"))
        .select("group_size", "keep_id", F.sha2("body", 256).alias("digest"))
    )
    return (
        rows.select("key", F.sha2("body", 256).alias("digest"))
        .join(groups, "digest")
        .select(
            F.col("key").alias(key), "keep_id", "group_size",
            F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns unchanged.

    An id may come with several texts: each is judged by itself. Of rows that repeat an id and its
    text, and of copies without an id, one stays.
    """
    found = exact_duplicates(docs, key, text).select(F.col(key).alias("_id"), F.col("text_sha256").alias("_digest"), "kept")
    fates = found.groupBy("_id", "_digest").agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    fates = settled(fates.where("not kept or n > 1"))
    marked = docs.withColumn("_own", F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256))
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest"))
    single = marked.join(sized(fates), same, "left_anti")
    repeated = fates.where("kept")
    if repeated.isEmpty():
        return single.select(docs.columns)
    first = marked.join(sized(repeated), same, "left_semi").dropDuplicates([key, "_own"])
    return single.union(first).select(docs.columns)
