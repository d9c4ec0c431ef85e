"""Word jobs over a folder of tables: tokens, batch counts and running counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverkit.operators import sinks, udfs, words
from riverkit.plans import order_ranges
from riverkit.sources import read_table
from riverkit.sources.topics import topic_values


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word (empty word included) over all lines."""
    return words.word_count(words.tokenize(_lines(spark, folder)))


def count_file_words(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Count the words of the text files under ``source`` and write a record ``(word,count)`` for each to the
    new folder ``target``."""
    lines = spark.read.text(source, lineSep="\n").select(F.lit(0).cast("long").alias("line_id"), "value")
    counts = words.word_count(words.tokenize(lines))
    sinks.write_lines(counts.select(sinks.labelled_line([F.col("word"), F.col("count").cast("string")]).alias("line")), target)
    return counts


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with its line and position: ``(line_id, pos, word)``."""
    return words.tokenize(_lines(spark, folder))


def drop_empty_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without the empty ones, positions kept."""
    return words.drop_empty(words.tokenize(_lines(spark, folder)))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every non-empty word occurrence in line order, that word's total so far."""
    lines = _lines(spark, folder)
    tokens = words.drop_empty(words.tokenize(lines))
    return words.running_word_count(tokens, ranges=order_ranges(lines, "line_id"))


def topic_word_count(spark: SparkSession, folder: str, topic: str = "demo-messages") -> DataFrame:
    """Word totals over one topic's text values (nulls skipped, empty words dropped)."""
    values = topic_values(read_table(spark, folder, "topic_records"), topic).where(F.col("value").isNotNull())
    tokens = words.drop_empty(words.tokenize(values, keep=["partition", "offset"]))
    return words.word_count(tokens)


def split_and_tag(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user flat map: the non-empty blank-separated words of each line."""
    rows = [
        (line_id, pos, w)
        for line_id, text in zip(pdf["line_id"].tolist(), pdf["value"].tolist())
        for pos, w in enumerate(text.rstrip(" ").split(" ") if text.strip(" ") else [])
        if w
    ]
    return pd.DataFrame(rows, columns=["line_id", "pos", "word"])


def numeric_tag(out: pd.DataFrame) -> pd.Series:
    """Tag each word 'number' when it is all digits, else 'word'."""
    return out["word"].str.fullmatch(r"[0-9]+").map({True: "number", False: "word"})


def flat_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A user one-to-many function (split lines into words), tagged for routing."""
    return udfs.flat_map_rows(
        _lines(spark, folder), split_and_tag, "line_id bigint, pos int, word string, tag string",
        tag=numeric_tag,
    )


# SQL (DuckDB dialect, tables as views under their names) restating what the jobs return.

_TOKEN_LISTS = """
    SELECT line_id,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM word_lines
"""

TOKENS_SQL = f"""
WITH t AS ({_TOKEN_LISTS})
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""

NON_EMPTY_TOKENS_SQL = f"SELECT * FROM ({TOKENS_SQL}) WHERE word <> ''"

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM ({NON_EMPTY_TOKENS_SQL})
"""
