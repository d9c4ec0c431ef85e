"""The document operators applied to whole tables of a folder, with their production settings.

Each function takes a session and the folder of the tables and returns one row per document,
page or match, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.llm import (
    alignment, bpe, decontamination, exact_dedup, html_text, language, language_model, near_dedup, quality, sharding,
    toxicity, url_filter,
)
from riverkit.llm.frames import id_remainder
from riverkit.sources import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), keep=F.max)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.balanced_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language.train_languages(docs.where(~held_out))
    return language.predict_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.bpe_tokens(docs).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    return language_model.perplexity_scores(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned without labels."""
    return quality.quality_scores(read_table(spark, folder, "documents"))


# Sections of sites that are shut out or let in whatever their addresses look like.
URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages may be used, judged by their addresses."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.url_verdicts(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.token_alignment(docs, digest=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
