"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Words whose presence goes with the label weigh more than the others, or long texts would be near by
their topic alone. How much more is chosen on examples that are held back, and so is the curve
that turns the neighbours' votes into probabilities. No other label has a part in either.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverkit.llm.frames import settled
from riverkit.llm.words import BASE, mix, slices, spread, word_hashes
from riverkit.session import ship_package

# Labelled documents that the index holds at most, drawn by a hash of their ids, and bytes of
# their texts. All of it passes through the driver.
MAX_EXAMPLES = 4_000
MAX_BYTES = 32 << 20

# A term's link with the label is certain from this chi-square on: chance gives that once in 10**8.
LEAST_LINK = 33.0
# Weights of such terms that are tried, as multiples of their TF-IDF, on one example in HELD_BACK.
LINKED_WEIGHTS = (1.0, 3.0, 10.0, 30.0)
HELD_BACK = 4

NEIGHBOURS = 25
BLOCK = 64

# Terms in more than one of so many examples are kept as full rows, which are quicker to add up.
COMMON = 30

# Postings of the texts that are searched at a time, if there is more than one: about 50 MB.
SEARCH_POSTINGS = 1_000_000


class Vectors(NamedTuple):
    """Word counts of the examples, one entry for each example and word in it."""

    ids: np.ndarray      # of the examples
    labels: np.ndarray
    owner: np.ndarray    # of each entry, ascending
    term: np.ndarray     # its place among all terms
    count: np.ndarray

    def some(self, chosen: np.ndarray) -> Vectors:
        mine = chosen[self.owner]
        place = np.cumsum(chosen) - 1
        return Vectors(
            self.ids[chosen], self.labels[chosen], place[self.owner[mine]], self.term[mine].astype(np.int64), self.count[mine]
        )


class Index(NamedTuple):
    terms: np.ndarray      # sorted hashes of all words of the examples
    idf: np.ndarray        # their weights, those of linked terms raised
    labels: np.ndarray     # of the examples that contain a word
    ids: np.ndarray
    cells: np.ndarray      # where each term's cells begin; a cell is a block of examples with the term
    block: np.ndarray      # of each cell
    most: np.ndarray       # the largest weight in each cell
    starts: np.ndarray     # where each cell's postings begin
    postings: np.ndarray   # places of the examples within their block, by cell
    weights: np.ndarray    # their normalised TF-IDF weights
    common: np.ndarray     # row of each term in ``table``, -1 for most terms
    table: np.ndarray      # weights of common terms, a column for each example; they have no cells
    silent: float          # score of texts that share no word with an example


def term_counts(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every text and term in it: the text's position, the term's and how often it occurs."""
    words, bounds = word_hashes(column)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    if not len(terms):
        return owner[:0], owner[:0], owner[:0]
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    hit = terms[at] == words
    pair, count = np.unique(owner[hit] * len(terms) + at[hit], return_counts=True)
    return pair // len(terms), pair % len(terms), count


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and of those with each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for part in slices(batches, "text"):
            total[:-1] += np.bincount(term_counts(part["text"], terms)[1], minlength=len(terms))
            total[-1] += len(part)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["at", "n"])

    table = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 1, np.int64)
    total[table["at"].to_numpy()] = table["n"].to_numpy()
    return int(total[-1]), total[:-1]


def read_examples(examples: DataFrame) -> tuple[Vectors, np.ndarray]:
    """The word counts of ``examples`` (``id``, ``text``, ``toxic``) and the sorted hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, bounds = word_hashes(part["text"])
            each = [np.unique(words[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [pa.array([x.astype(kind).tobytes() for x in y], pa.binary()) for y, kind in zip(zip(*each, strict=True), (np.uint64, np.int32), strict=True)]
            yield pa.RecordBatch.from_arrays([part["id"], part["toxic"], *columns], names=["id", "toxic", "words", "counts"])

    table = examples.mapInArrow(run, "id long, toxic long, words binary, counts binary").orderBy("id").toArrow()
    words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
    count = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
    owner = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table["words"].to_pylist()])
    terms, term = np.unique(words, return_inverse=True)
    return Vectors(
        table["id"].to_numpy(), table["toxic"].to_numpy(), owner.astype(np.int32), term.astype(np.int32), count
    ), terms


def linked_terms(examples: Vectors, terms: int) -> np.ndarray:
    """Whether each term's presence depends on the label, by a chi-square test."""
    total, toxic = len(examples.labels), examples.labels.sum()
    n = np.bincount(examples.term, minlength=terms).astype(float)
    bad = np.bincount(examples.term, examples.labels[examples.owner], terms)
    scale = n * (total - n) * float(toxic * (total - toxic))
    excess = bad * total - n * toxic
    return np.divide(excess**2 * total, scale, out=np.zeros(terms), where=scale > 0) >= LEAST_LINK


def build_index(examples: Vectors, terms: np.ndarray, idf: np.ndarray, linked_weight: float = 1.0) -> Index:
    """An index of ``examples``, whose terms have the weights ``idf``."""
    idf = idf * np.where(linked_terms(examples, len(terms)), linked_weight, 1.0)
    lengths = np.bincount(examples.owner, minlength=len(examples.ids))
    silent, share = examples.labels[lengths == 0], examples.labels.mean() if len(examples.ids) else 0.0
    ids, labels, owner, term, count = examples.some(lengths > 0)
    weight = (1 + np.log(count)) * idf[term]
    weight = weight / np.sqrt(np.bincount(owner, weight**2, minlength=len(ids)))[owner]
    # Examples with the same heaviest term lie together, so that few blocks can hold a large cosine.
    heaviest = np.zeros(len(ids), np.int64)
    rising = np.lexsort((weight, owner))
    heaviest[owner[rising]] = term[rising]
    near = np.argsort(heaviest, kind="stable")
    owner = np.argsort(near)[owner]
    blocks = len(ids) // BLOCK + 1
    often = np.flatnonzero(np.bincount(term, minlength=len(terms)) > len(ids) / COMMON)
    common = np.full(len(terms), -1, np.int32)
    common[often] = np.arange(len(often))
    table = np.zeros((len(often), blocks * BLOCK), np.float32)
    rare = common[term] < 0
    table[common[term[~rare]], owner[~rare]] = weight[~rare]
    term, owner, weight = term[rare], owner[rare], weight[rare]
    cell = term * blocks + owner // BLOCK
    order = np.lexsort((owner, cell))
    weight = weight[order].astype(np.float32)
    cell, starts = np.unique(cell[order], return_index=True)
    return Index(
        terms, idf, labels[near], ids[near],
        np.searchsorted(cell, np.arange(len(terms) + 1) * blocks), (cell % blocks).astype(np.int32),
        np.maximum.reduceat(weight, starts) if len(starts) else weight, np.append(starts, len(order)),
        (owner[order] % BLOCK).astype(np.uint8), weight, common, table, float((silent.sum() + share) / (len(silent) + 1)),
    )


def nearest(
    index: Index, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each of some texts the examples of the largest cosine, the nearest first, and these cosines;
    places without one have the cosine 0. The texts are unit vectors, one entry for each term.

    Common terms are added up for all examples. Then every text opens its blocks by the largest
    cosine they could hold, ever more at a time, until none can beat its worst neighbour.
    """
    blocks = len(index.labels) // BLOCK + 1
    common = index.common[term]
    vectors = np.zeros((texts, len(index.table)), np.float32)
    vectors[owner[common >= 0], common[common >= 0]] = weight[common >= 0]
    known = (vectors @ index.table).reshape(texts, blocks, BLOCK)
    owner, term, weight = owner[common < 0], term[common < 0], weight[common < 0]
    count = index.cells[term + 1] - index.cells[term]
    cell, row, heavy = spread(index.cells[term], count), np.repeat(owner, count), np.repeat(weight, count)
    place = row * blocks + index.block[cell]
    limit = np.bincount(place, heavy * index.most[cell], minlength=texts * blocks).reshape(texts, blocks)
    limit += known.max(axis=2)
    order = np.argsort(-limit, axis=1, kind="stable")
    limit = np.take_along_axis(limit, order, axis=1)
    rank = np.empty((texts, blocks), np.int16)
    np.put_along_axis(rank, order, np.arange(blocks, dtype=np.int16)[None], axis=1)
    turn = rank.ravel()[place]
    by_turn = np.argsort(turn, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(turn, minlength=blocks)))
    found, cosine = np.zeros((texts, NEIGHBOURS), np.int64), np.zeros((texts, NEIGHBOURS))
    at, width = 0, 4
    while at < blocks:
        live = limit[:, at] > cosine[:, -1]
        if not live.any():
            break
        opened = order[:, at:at + width]
        mine = by_turn[ends[at]:ends[at + opened.shape[1]]]
        mine = mine[live[row[mine]]]
        first = index.starts[cell[mine]]
        count = index.starts[cell[mine] + 1] - first
        posting = spread(first, count)
        slot = np.repeat((row[mine] * opened.shape[1] + turn[mine] - at) * BLOCK, count) + index.postings[posting]
        score = np.bincount(slot, np.repeat(heavy[mine], count) * index.weights[posting], minlength=opened.size * BLOCK)
        score = score.reshape(texts, -1, BLOCK) + np.take_along_axis(known, opened[:, :, None], axis=1)
        cosine = np.concatenate((cosine, score.reshape(texts, -1)), axis=1)
        numbers = (opened[:, :, None] * BLOCK + np.arange(BLOCK)).reshape(texts, -1)
        found = np.concatenate((found, numbers), axis=1)
        best = np.argpartition(-cosine, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(cosine, best, axis=1), axis=1, kind="stable"), axis=1)
        found, cosine = (np.take_along_axis(x, best, axis=1) for x in (found, cosine))
        at, width = at + width, 2 * width
    return found, cosine


def votes(
    index: Index, owner: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int
) -> tuple[np.ndarray, list[list[int]]]:
    """For each text the nearest examples' label, weighted by cosine, and the toxic ones among them."""
    weight = (1 + np.log(count)) * index.idf[term]
    weight /= np.sqrt(np.bincount(owner, weight**2, texts))[owner]
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    postings = index.starts[index.cells[term + 1]] - index.starts[index.cells[term]]
    size = np.append(0, np.cumsum(postings))[bounds] + np.arange(texts + 1) * len(index.labels)
    vote, evidence = np.full(texts, index.silent), []
    at = 0
    while at < texts:
        stop = max(at + 1, int(np.searchsorted(size, size[at] + SEARCH_POSTINGS, "right")) - 1)
        mine = slice(bounds[at], bounds[stop])
        found, cosine = nearest(index, owner[mine] - at, term[mine], weight[mine], stop - at)
        total = cosine.sum(1)
        label = np.where(cosine > 0, index.labels[np.minimum(found, len(index.labels) - 1)], 0)
        np.divide((cosine * label).sum(1), total, out=vote[at:stop], where=total > 0)
        evidence += [index.ids[x[y == 1]].tolist() for x, y in zip(found, label, strict=True)]
        at = stop
    return vote, evidence


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Slope and intercept of the logistic curve from votes to labels, and its mean loss. Two made-up
    votes, one of each label at its own end, keep the curve finite and rising."""
    x = np.stack((np.append(votes, (0, 1)), np.ones(len(votes) + 2)), axis=1)
    y = np.append(labels, (0, 1))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * curve)
        curve += np.clip(step, -5, 5)
    p = np.clip(1 / (1 + np.exp(-x @ curve)), 1e-9, 1 - 1e-9)
    return curve, float(-np.where(y == 1, np.log(p), np.log(1 - p)).mean())


def choose(spark: SparkSession, examples: Vectors, terms: np.ndarray, idf: np.ndarray) -> tuple[float, np.ndarray]:
    """The weight of linked terms and the curve that suit examples which the index doesn't hold. Each
    weight is one task's work."""
    shared = spark.sparkContext.broadcast((examples, terms, idf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, terms, idf = shared.value
        held = mix(examples.ids.view(np.uint64) * np.uint64(BASE)) % np.uint64(HELD_BACK) == 0
        rest, tried = examples.some(~held), examples.some(held)
        for batch in batches:
            for k in batch["id"].to_pylist():
                index = build_index(rest, terms, idf, LINKED_WEIGHTS[k])
                found = votes(index, tried.owner, tried.term, tried.count, len(tried.ids))[0]
                curve, loss = calibrate(found, tried.labels)
                yield pa.RecordBatch.from_arrays([pa.array([loss]), pa.array([k]), pa.array([curve.tolist()])], names=["loss", "k", "curve"])

    weights = len(LINKED_WEIGHTS)
    best = min(spark.range(0, weights, 1, weights).mapInArrow(run, "loss double, k long, curve array<double>").collect())
    return LINKED_WEIGHTS[best.k], np.array(best.curve)


# The index that this process has built last, and for which broadcast.
_built: dict[str, Index] = {}


def index_for(name: str, examples: Vectors, terms: np.ndarray, idf: np.ndarray, weight: float) -> Index:
    """The index of broadcast examples. They are a third of its size, so each process builds its own."""
    if name not in _built:
        _built.clear()
        _built[name] = build_index(examples, terms, idf, weight)
    return _built[name]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """For every document ``key``, ``score`` (0 to 1) and ``evidence``: the ids of the toxic examples
    among its nearest neighbours, the nearest first.

    The examples are documents that ``labels`` marks 0 or 1: at most ``MAX_EXAMPLES`` of them with
    ``MAX_BYTES`` of text. All their words count, with weights from all documents. The score is the chance
    that a text with such neighbours is toxic. A text that shares no word with an example, be it null
    or empty, is judged by the examples without words and the mean label. Without examples of
    both labels every score is that label, or 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).cast("long").alias("id"), F.col(toxic).cast("long").alias("toxic"))
    drawn = settled(marked.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES))
    # Rows that repeat an id don't add examples. The window sees the drawn ones only.
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("id"), "id"))
    examples = settled(
        docs.join(F.broadcast(drawn), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))
        .withColumn("size", size).where(F.col("size") <= MAX_BYTES).select("id", "text", "toxic")
    )
    vectors, terms = read_examples(examples)
    if len(set(vectors.labels.tolist())) < 2:
        only = float(vectors.labels[0]) if len(vectors.labels) else 0.0
        return docs.select(F.col("id").alias(key), F.lit(only).alias("score"), F.array().cast("array<long>").alias("evidence"))
    total, seen = document_frequencies(docs, terms)
    idf = np.log((total + 1) / (seen + 1)) + 1e-6
    weight, curve = choose(spark, vectors, terms, idf)
    shared = spark.sparkContext.broadcast((uuid4().hex, vectors, terms, idf, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_for(*shared.value)
        for part in slices(batches, "text"):
            vote, evidence = votes(index, *term_counts(part["text"], index.terms), len(part))
            score = 1 / (1 + np.exp(-vote * curve[0] - curve[1]))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], names=["id", "score", "evidence"]
            )

    return docs.mapInArrow(run, "id long, score double, evidence array<long>").withColumnRenamed("id", key)
