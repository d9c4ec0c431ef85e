"""Text quality from weak labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates how accurate each
of them is from how often they agree, and the resulting posteriors train a linear scorer over hashed
features, which also judges documents on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riverkit.llm.frames import settled
from riverkit.llm.words import IS_LINE_END, slices, text_bytes, word_hashes
from riverkit.session import ship_package

# Documents that the scorer is fitted on at most, drawn by a hash of their ids.
MAX_TRAINING = 10_000
FEATURES = 1 << 10
ROUNDS = 300

# Words of the whole collection that count as frequent. Running text of any language is full of them.
FREQUENT = 200

# Texts of fewer words are short.
SHORT = 20

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = LETTER[128:] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#$%&*+<=>@\\^_`{|}~")] = True
STOP = np.zeros(256, bool)
STOP[list(b".!?")] = True

# One labeller for each kind of evidence: it votes good within the first range, bad outside the second
# one, and is silent between them.
VOTES = {
    "words": ((50, np.inf), (2, np.inf)),
    "sentence ends": ((0.03, 0.3), (0.01, 1)),
    "frequent words": ((0.15, 1), (0.05, 1)),
    "variety": ((0.5, 1), (0.2, 1)),
    "repeated lines": ((0, 0.05), (0, 0.3)),
    "symbols": ((0, 0.01), (0, 0.04)),
    "capitals": ((0, 0.1), (0, 0.3)),
}


def measures(column: pa.Array, frequent: np.ndarray) -> np.ndarray:
    """One row per text with a number for each labeller: words; the share of words that end a sentence,
    that are frequent and that are new in the text; of lines that repeat an earlier one; of symbols in
    the characters and of capitals in the letters. ``frequent`` has sorted word hashes."""
    raw, bounds = text_bytes(column)
    words, at = word_hashes(column)
    lines, line_at = word_hashes(column, IS_LINE_END)
    letters = LETTER[raw]

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def different(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(column)), np.diff(bounds))
        order = np.lexsort((items, owner))
        items, owner = items[order], owner[order]
        new = np.append(True, (np.diff(items) != 0) | (np.diff(owner) != 0))[:len(items)]
        return np.bincount(owner[new], minlength=len(column))

    count = np.maximum(np.diff(at), 1)
    ends = STOP[raw] & ~np.append(STOP[raw][1:] | letters[1:], False)[:len(raw)]
    place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
    known = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
    size = np.maximum(np.diff(bounds), 1)
    return np.stack([
        np.diff(at), per_text(ends, bounds) / count, per_text(known, at) / count, different(words, at) / count,
        1 - different(lines, line_at) / np.maximum(np.diff(line_at), 1) * (np.diff(line_at) > 0) - (np.diff(line_at) == 0),
        per_text(SYMBOL[raw], bounds) / size, per_text(UPPER[raw], bounds) / np.maximum(per_text(letters, bounds), 1),
    ], 1)


def votes(found: np.ndarray) -> np.ndarray:
    """1 for a good text, 0 for a bad one, -1 for no vote. Nobody votes on a text without words, and shares
    of words or lines say nothing about a short one."""
    good, fair = (np.array(x, float) for x in zip(*VOTES.values(), strict=True))
    said = np.where((found >= good[:, 0]) & (found <= good[:, 1]), 1, np.where((found < fair[:, 0]) | (found > fair[:, 1]), 0, -1))
    said[found[:, 0] < SHORT, 1:5] = -1
    said[found[:, 0] == 0] = -1
    return said


def estimate(patterns: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By expectation-maximisation over how often each pattern of votes occurs: the probability that a
    text with it is good; and the share of bad ones in each labeller's votes on good texts and on bad texts.

    Texts are bad in several ways, and most labellers see only one of them. So there is a class of good
    texts and one for each labeller's kind of bad ones. No label is known: at first a text is good
    unless somebody objects, and the classes then draw texts to them by all votes together.
    """
    against = patterns == 0
    share = np.column_stack([~against.any(1), against]) + 0.02
    share = share / share.sum(1, keepdims=True)
    said = np.stack([patterns == x for x in (0, 1)]).astype(float)
    for _ in range(200):
        weight = count[:, None] * share
        # Shares of bad and good votes for each class and labeller. Silence says nothing.
        votes = np.einsum("pc,vpl->vcl", weight, said) + 0.1
        votes /= votes.sum(0)
        logs = np.log((weight.sum(0) + 1) / (count.sum() + len(weight.T))) + np.einsum("vpl,vcl->pc", said, np.log(votes))
        share = np.exp(logs - logs.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    weight = np.stack([count * share[:, 0], count * (1 - share[:, 0])])
    votes = np.einsum("cp,vpl->clv", weight, said)
    return share[:, 0], votes[:, :, 0] / np.maximum(votes.sum(2), 1e-9)


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the ``FREQUENT`` most frequent words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 16 << 20):
            found, n = np.unique(word_hashes(part["text"])[0], return_counts=True)
            # A word that is rarer than this in every part can't be among the most frequent ones.
            often = n * FREQUENT * 50 >= n.sum()
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()["word"].to_numpy()
    return np.sort(top.astype(np.int64).view(np.uint64))


def features(column: pa.Array, found: np.ndarray) -> np.ndarray:
    """Hashed pairs of neighbouring characters, scaled to unit length, and the measures ``found``."""
    raw, bounds = text_bytes(column)
    pair = (raw[:-1].astype(np.int64) * 256 + raw[1:]) * 0x9E3779B1 >> 12 & (FEATURES - 1) if len(raw) else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))[:len(pair)]
    counts = np.bincount(owner * FEATURES + pair, minlength=len(column) * FEATURES).reshape(len(column), FEATURES)
    counts = np.sqrt(counts)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    found = np.column_stack([np.minimum(found[:, 0], 100) / 100, found[:, 1:]])
    return np.hstack([counts, found, np.ones((len(column), 1))]).astype(np.float32)


def fit(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps."""
    weight = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(ROUNDS):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - good
        new = ahead - 2.0 * (rows.T @ error / max(len(rows), 1) + 1e-5 * ahead)
        weight, ahead = new, new + k / (k + 3) * (new - weight)
    return weight


def quality_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document ``key``, ``score`` (0 to 1, higher is better), ``weak_label`` (what the votes
    alone say) and ``kept`` (the score is 0.5 or more).

    No labels are read. Vote patterns are counted over all documents; the scorer is fitted on at most
    ``MAX_TRAINING`` of them. A text without words, be it null, empty or blank, scores 0 and has a null weak label.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    frequent = frequent_words(docs)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, count = np.unique(votes(measures(part["text"], frequent)), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int64())), pa.array(count)], names=["votes", "n"])

    table = docs.select("text").mapInArrow(vote, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toArrow()
    patterns = np.array(table["votes"].to_pylist(), np.int64).reshape(-1, len(VOTES))
    heard = (patterns >= 0).any(1)
    patterns, count = patterns[heard], table["n"].to_numpy()[heard]
    known = dict(zip(map(tuple, patterns.tolist()), estimate(patterns, count)[0].tolist(), strict=True))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 18):
            found = measures(part["text"], frequent)
            good = [known.get(tuple(x)) for x in votes(found).tolist()]
            rows = [x.tobytes() for x in features(part["text"], found)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(good, pa.float64())], names=["row", "good"])

    drawn = settled(docs.select("id").dropna().orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING))
    taught = docs.join(F.broadcast(drawn), "id", "left_semi").select("text").mapInArrow(sample, "row binary, good double").dropna().toArrow()
    rows = np.frombuffer(b"".join(taught["row"].to_pylist()), np.float32).reshape(-1, FEATURES + len(VOTES) + 1)
    shared = spark.sparkContext.broadcast(fit(rows, taught["good"].to_numpy().astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 18):
            found = measures(part["text"], frequent)
            score = 1 / (1 + np.exp(-np.clip(features(part["text"], found) @ shared.value, -30, 30).astype(float)))
            weak = [known.get(tuple(x)) for x in votes(found).tolist()]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.where(found[:, 0] > 0, score, 0.0)), pa.array(weak, pa.float64())], names=["id", "score", "weak_label"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double, weak_label double").withColumn("kept", F.col("score") >= 0.5).withColumnRenamed("id", key)
