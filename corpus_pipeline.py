"""Prepare a document collection for language-model training.

Stages, each working on what the one before it kept: documents in no known language go, then
copies, near copies and documents that contain benchmark items; the rest is encoded to tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.llm import bpe, decontamination, exact_dedup, language, near_dedup
from riverkit.session import work_path
from riverkit.sources import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that is recognised; it fills in a missing ``lang``."""
    return language.in_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_benchmarks(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids; ``restored`` says that these give back the text."""
    coded = bpe.bpe_tokens(docs)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.withColumn("restored", same).drop("decoded")


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder. Each result is written as Parquet under
    the shared folder and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    target = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
