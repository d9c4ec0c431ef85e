"""Benchmark decontamination: find test items inside documents of any length.

An item of n shingles that a document contains to the share t may miss ``floor(n * (1 - t))`` of
them, so of any one more, at least one is in the document. Items are therefore partitioned by
size, and each size looks for that many of its smallest min-hash values among all shingles of
the documents. Signatures of the documents would not do: beside a document of 5,000 words, an
item of 30 is a similarity of 0.006. Exact shingle containment then confirms each pair found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverkit.llm.frames import bound, settled, sized


def word_list(text: Column) -> Column:
    """Lower-case words of letters and digits; an empty list for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def starts(words: Column, size: int) -> Column:
    """Positions at which shingles begin: one, if there are fewer than ``size`` words."""
    count = F.size(words)
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - size, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def shingle_texts(words: Column, size: int) -> Column:
    return F.array_distinct(F.transform(starts(words, size), lambda i: F.array_join(F.slice(words, i + 1, size), " ")))


def shingle_hashes(hashes: Column, size: int) -> Column:
    """The hash of each shingle from the hashes of its words."""
    return F.transform(starts(hashes, size), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", size: int = 5, percent: int = 80,
) -> DataFrame:
    """Every pair of a document and a test item of which the document contains ``percent`` or more
    of the distinct ``size``-word shingles: ``key``, ``item``, ``shared`` and ``item_shingles``.

    Case, punctuation and white space don't count. A text of fewer than ``size`` words is one
    shingle, which only an equally short document can contain; null and empty texts match nothing.
    Items with the same words are searched once and reported each; repeated rows are reported once.
    """
    def marks(body: str) -> Column:
        return bound(F.transform(word_list(F.col(body)), lambda x: F.xxhash64(x)), lambda x: shingle_hashes(x, size))

    def shingles(body: str) -> Column:
        return bound(word_list(F.col(body)), lambda x: shingle_texts(x, size))

    known = settled(
        items.select(F.col(item).alias("item"), F.array_distinct(marks(item_text)).alias("marks"), shingles(item_text).alias("wanted"))
        .where("size(wanted) > 0").withColumn("set", F.xxhash64("wanted"))
    )
    misses = F.floor(F.size("marks") * (100 - percent) / 100).cast("int")
    probes = settled(known.select(F.explode(F.slice(F.array_sort("marks"), F.lit(1), misses + 1)).alias("mark"), "set").distinct())
    found = settled(
        docs.select(F.col(key).alias("key"), F.explode(marks(text)).alias("mark"))
        .join(sized(probes), "mark").select("key", "set").distinct()
    )
    suspects = settled(found.select("key").distinct())
    texts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sized(suspects), "key", "left_semi")
        .select("key", shingles("text").alias("own"))
    )
    shared = F.size(F.array_intersect("own", "wanted"))
    return (
        found.join(sized(known), "set").join(texts, "key")
        .select(F.col("key").alias(key), F.col("item").alias(item), shared.alias("shared"), F.size("wanted").alias("item_shingles"))
        .where(F.col("shared") * 100 >= F.col("item_shingles") * percent).distinct()
    )


def without_benchmarks(docs: DataFrame, items: DataFrame, key: str = "doc_id", **how: str | int) -> DataFrame:
    """The documents that contain no test item, all columns unchanged."""
    leaked = settled(benchmark_matches(docs, items, key, **how).select(key).distinct())
    return docs.join(sized(leaked), key, "left_anti").select(docs.columns)
