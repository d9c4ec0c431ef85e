"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

A word is a path through a trie and, read backwards, through a second one. Each node has a number,
so the integers (node of the beginning, node of the rest) stand for a word with one position skipped,
or with a gap at which a character could be inserted. Words that meet at a pair are neighbours: no
two words are compared letter by letter, and none is missed.

A pair leaves one character open, so at most one word for each letter of the alphabet meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riverkit.llm.frames import ascii_lower, settled
from riverkit.llm.words import BASE, INVERSE, mix, powers, slices
from riverkit.session import ship_package

# Latin letters, with those of Western European languages, once A-Z are lower-cased.
LETTERS = r"a-zÀ-ÿ"

# Node numbers of both tries come from different multipliers of the character codes.
_FORWARD, _BACKWARD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def letter_runs(docs: DataFrame, text: str = "text", least: int = 1) -> DataFrame:
    """One row per longest run of letters with ``least`` characters or more, as ``word``, beside the
    other columns of ``docs``. A-Z are lower-cased. A null text has none."""
    found = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(*[x for x in docs.columns if x not in (text, "word")], F.explode(found).alias("word"))


def node_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All node pairs of some words: the word's position, both nodes, whether the pair skips a
    character, and whether it is the one that stands for the deletion of that character.

    A node's number is a 64-bit hash of the letters that lead to it, from running sums over all
    words. Tasks number alike without a shared dictionary, and a long word costs its length.
    Different nodes share a number with a chance of about 2**-60.
    """
    texts = [x.encode("utf-32-le") for x in words.to_pylist()]
    size = np.fromiter((len(x) // 4 for x in texts), np.int64, len(texts))
    codes = np.frombuffer(b"".join(texts), np.uint32).astype(np.uint64) + np.uint64(1)
    total = len(codes)
    up, down = powers(BASE, total + 1), powers(INVERSE, total + 1)
    sums, back = np.zeros(total + 1, np.uint64), np.zeros(total + 1, np.uint64)
    np.cumsum(mix(codes * _FORWARD) * up[:total], out=sums[1:])
    np.cumsum(mix(codes * _BACKWARD) * down[:total], out=back[1:])

    # A word of n letters has n + 1 nodes in each trie: after 0 to n letters, and before them.
    owner = np.repeat(np.arange(len(size)), size + 1)
    start = (np.cumsum(size) - size)[owner]
    end = start + size[owner]
    place = np.arange(total + len(size)) - owner
    before = mix((sums[place] - sums[start]) * down[start])
    after = mix((back[end] - back[place]) * up[end])

    skips = np.flatnonzero(place < end)
    at = place[skips]
    last = at + 1 == end[skips]
    # Deleting any letter of a run of equal ones gives the same word: the last one stands for all.
    ends_run = last | (codes[at] != codes[np.minimum(at + 1, total - 1)])
    return (
        np.concatenate([owner[skips], owner]),
        np.concatenate([before[skips], before]),
        np.concatenate([after[skips + 1], after]),
        np.arange(len(skips) + len(owner)) < len(skips),
        np.concatenate([ends_run, np.zeros(len(owner), bool)]),
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "word"):
        owner, before, after, skips, deletes = node_pairs(part["word"])
        yield pa.RecordBatch.from_arrays(
            [part["id"].take(pa.array(owner)), pa.array(before.view(np.int64)), pa.array(after.view(np.int64)),
             pa.array(skips), pa.array(deletes)],
            names=["id", "before", "after", "skips", "deletes"],
        )


def nearest_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (the smallest id among them) of every word with a neighbour,
    from distinct words ``(id, word)``.

    At a pair meet the words that skip a character there, which replace it in each other, and
    the one word, if any, without that character. Counts and smallest ids of these are
    enough: pairs of words are never listed.
    """
    ship_package(words.sparkSession)
    pairs = words.select("id", "word").mapInArrow(
        _pairs, "id long, before long, after long, skips boolean, deletes boolean"
    )
    here = Window.partitionBy("before", "after")
    in_order = here.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipping = F.when(F.col("skips"), F.col("id"))
    deleting = F.when(F.col("deletes"), F.col("id"))
    met = pairs.select(
        "id", "skips", "deletes",
        F.count(skipping).over(in_order).alias("n_skip"), F.count(deleting).over(in_order).alias("n_delete"),
        F.min(skipping).over(in_order).alias("first"),
        F.nth_value(skipping, 2, ignoreNulls=True).over(in_order).alias("second"),
        F.min(deleting).over(in_order).alias("longer"),
        F.min(F.when(~F.col("skips"), F.col("id"))).over(in_order).alias("shorter"),
    )
    replaced = F.when(F.col("first") == F.col("id"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("deletes"), F.col("shorter"))
    near = F.when(F.col("skips"), F.col("n_skip") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("n_delete"))
    best = F.when(F.col("skips"), F.least(replaced, shorter)).otherwise(F.col("longer"))
    return met.select("id", near.alias("near"), best.alias("best")).where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """The end of the chain that starts at each ``id``, as ``root``, from links ``(id, form_id)``
    without circles. Every round doubles the steps taken."""
    links = settled(links.select("id", F.col("form_id").alias("root")))
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        step = settled(links.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"), "further"))
        links = step.select("id", "root")
        if step.where("further is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Distinct words with the form that each is probably a variant of, from one row per occurrence.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (neighbours) and
    ``form_n``. Only words of ``least_length`` characters that occur ``least_count`` times take part.
    A word's form is its most frequent neighbour, the first in code-point order among equals, if
    that occurs at least ``ratio`` times as often; otherwise ``form`` and ``form_n`` are null. ``root``
    is the last word on the way from form to form, or the word itself. Null words are left out.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1: forms have to be more frequent than their variants")
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    # Ids follow the order in which words are preferred as forms, so the best neighbour has the smallest.
    known = settled(
        counted.where(F.col("n") >= least_count).orderBy(F.desc("n"), "word")
        .withColumn("id", F.monotonically_increasing_id())
    )
    near = nearest_words(known)
    forms = known.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = settled(known.join(near, "id", "left").join(forms, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(x)).alias(y)
          for x, y in (("best", "form_id"), ("form", "form"), ("form_n", "form_n"))],
    ))
    roots = last_forms(found.where("form_id is not null").select("id", "form_id"))
    names = known.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return found.join(roots.join(names, "root"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
