"""Lines of text files, as a table that keeps their order and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverkit.plans import small


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its place: ``(file, line_no, value)``.

    ``file`` is the file's name without folders and ``line_no`` counts from 1, as when reading the
    file from top to bottom. A line ends at a line feed; a carriage return right before that belongs
    to the line end. Empty lines count. Large files are read in several splits. The lines are
    written to the checkpoint folder once, so that they stay with their split; then each split's lines
    are counted, and the counts of the splits before it give its first number.
    """
    where = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(
        where["file_path"].alias("path"), where["file_name"].alias("file"), where["file_block_start"].alias("start"),
        where["file_size"].alias("bytes"), F.monotonically_increasing_id().alias("at"), "value",
    ).checkpoint()
    splits = lines.groupBy("path", "start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.sum(F.octet_length("value") + F.lit(1)).alias("read"), F.first("bytes").alias("bytes"),
    )
    file = Window.partitionBy("path")
    earlier = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "start", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        # The last line of a file that doesn't end in a line feed keeps its carriage return.
        F.when((F.sum("read").over(file) == F.col("bytes") + 1) & (F.max("start").over(file) == F.col("start")), F.col("last"))
        .alias("open"),
    ).checkpoint()
    ended = F.col("open").isNull() | (F.col("at") != F.col("open"))
    return lines.join(small(splits), ["path", "start"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"),
        F.when(ended, F.regexp_replace("value", "\r\\z", "")).otherwise(F.col("value")).alias("value"),
    )


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land in ``folder``, as a stream of ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder, lineSep="\n")
