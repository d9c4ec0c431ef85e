"""Language-model scores: a hierarchical Pitman-Yor model over words.

Each text is a sequence of words and one end. Every word of the training texts, and the end, has a
context restaurant, whose dishes are the words that follow it. All context restaurants share one
parent, whose base is uniform. Seatings are sampled by Gibbs sweeps, and the predictive
probabilities are taken from their averages.

Texts are kept as blocks of tokens. Each block sends its different pairs of words, compressed, to
buckets by their hashes. A bucket counts and seats its pairs and answers every block that sent some,
so that pairs are sent once and a pair has at most one entry a block, however common it is. What a
bucket or a block needs to know about words it asks from the table of all words, which is dealt by
ranges of hashes.

The driver holds only the number of words by their guests in the parent, whose size is bounded by
the root of twice the tokens: words with equally many guests there are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riverkit.llm.frames import settled_lean
from riverkit.llm.words import BASE, mix, slices, word_hashes
from riverkit.session import ship_package

STRENGTH = 1.0
BURN_IN = 10
SAMPLES = 10
COPIES = 8
BASE_PRIOR = 0.1

# Sweeps over the context restaurants, after which the tables hardly change any more.
SWEEPS = 3

BLOCK_BYTES = 8 << 20

# Tokens for each bucket of pairs. One takes about 400 MB while its pairs are counted.
BUCKET_TOKENS = 6_000_000

# The buckets are filled in so many turns, and the disk holds the pairs sent in one turn only.
TURNS = 2

# Ranges of words, or as many as there are buckets.
WORD_RANGES = 64

# Pairs seated at a time.
SEATED = 1 << 17


class Parent(NamedTuple):
    guests: np.ndarray  # numbers of guests, ascending from 0 for unknown words
    chance: np.ndarray  # P(word) at those numbers

    def of(self, guests: np.ndarray) -> np.ndarray:
        return self.chance[np.searchsorted(self.guests, np.rint(guests).astype(np.int64))]


def packed(values: np.ndarray) -> bytes:
    """Compressed values: first the lowest byte of each, then the next ones, which are often all 0."""
    return pa.compress(values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    raw = np.frombuffer(pa.input_stream(value.as_buffer(), compression="zstd").read(), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def steps(ascending: np.ndarray) -> np.ndarray:
    """The first value and the differences to the next ones, which take less space when packed."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def packed_words(ascending: np.ndarray) -> bytes:
    return packed(steps(ascending))


def unpacked_words(value: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpacked(value, np.uint64))


def array_of(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def listed(values: np.ndarray | pa.Array) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays([0, len(values)], pa.array(values) if isinstance(values, np.ndarray) else values)


def token_stream(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a 0 as each text's end, and the texts' numbers of tokens."""
    tokens, lengths = [], []
    for piece in slices([part], "text"):
        words, bounds = word_hashes(piece["text"])
        tokens.append(np.insert(words, bounds[1:], 0))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def pair_hashes(above: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each word and the one before it."""
    return mix(above * np.uint64(BASE) + word)


def block_pairs(at: np.ndarray) -> np.ndarray:
    """Each token and the one before it as one number, given the tokens' places among the block's
    words. A text begins after an end, with which the block closes."""
    return np.append(at[-1], at[:-1]).astype(np.int64) << 32 | at


def token_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``text``, ``learn``, ``wanted``) as blocks of tokens: the block's different
    ``words``, how often each is in texts to learn from (``n``), and every token's place among them
    (``word_at``). Here and below, ``words`` are in the order of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, part in enumerate(slices(batches, "text", BLOCK_BYTES)):
            tokens, lengths = token_stream(part)
            words, at = np.unique(tokens, return_inverse=True)
            learn = np.repeat(part["learn"].to_numpy(zero_copy_only=False), lengths)
            columns = {
                "block": pa.array([TaskContext.get().partitionId() << 32 | number]), "size": pa.array([len(tokens)]),
                **{x: listed(part[x]) for x in ("id", "learn", "wanted")}, "lengths": pa.array([packed(lengths)]),
                "word_at": pa.array([packed(at.astype(np.int32))]), "words": pa.array([packed_words(words)]),
                "n": pa.array([packed(np.bincount(at[learn], minlength=len(words)))]),
            }
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    return settled_lean(texts.mapInArrow(
        run, f"block long, size long, id array<{texts.schema['id'].dataType.simpleString()}>, learn array<boolean>, "
        "wanted array<boolean>, lengths binary, word_at binary, words binary, n binary",
    ))


def each_word(rows: DataFrame, kind: str, *names: str) -> DataFrame:
    """One row for each word that ``rows`` list, with its values, which are of one kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = [unpacked(batch[x][row], np.dtype(kind)) for x in names]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (unpacked_words(batch["words"][row]).view(np.int64), *values)], names=["word", *names])

    return rows.select("words", *names).mapInArrow(run, ", ".join(["word long", *(f"{x} {kind}" for x in names)]))


def count_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """The pairs of words in ``blocks``, in so many buckets.

    Of the pairs met more than once in texts to learn from, a bucket has the different ``words``, the
    places of both among them (``above_at``, ``word_at``) and how often they were met (``n``). It starts with one
    table for each; ``guests`` and ``own`` say how many fewer tables than customers that makes for each
    word and in its restaurant. ``codes`` has for every block, by its pairs' hashes, 0 for a pair not
    met, 1 for one met once, and else its place among the others plus 2."""
    turns = min(TURNS, buckets)

    def send(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = unpacked_words(batch["words"][row])
                learn = np.repeat(array_of(batch["learn"][row]), unpacked(batch["lengths"][row], np.int64))
                pairs = np.sort(block_pairs(unpacked(batch["word_at"][row], np.int32)) << 1 | learn)
                first = np.flatnonzero(np.diff(pairs >> 1, prepend=-1))
                count = np.add.reduceat(pairs & 1, first)
                above, word = pairs[first] >> 33, pairs[first] >> 1 & 0xFFFFFFFF
                bucket = bucket_of(pair_hashes(words[above], words[word]), buckets)
                order = np.flatnonzero(bucket % turns == turn)
                order = order[np.argsort(bucket[order], kind="stable")]
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order], prepend=-1)))[1:]:
                    used = np.zeros(len(words), bool)
                    used[above[part]] = used[word[part]] = True
                    place = np.cumsum(used, dtype=np.int32) - np.int32(1)
                    columns = (steps(words[used]), steps(place[above[part]]), place[word[part]], count[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(bucket[part[0]])]), batch["block"].slice(row, 1), *(pa.array([packed(x)]) for x in columns)], names=["bucket", "block", "words", "above", "word", "n"]
                    )

    def merge(table: pa.Table) -> pa.Table:
        names = [unpacked_words(x) for x in table["words"]]
        above = np.concatenate([x[np.cumsum(unpacked(at, np.int32))] for x, at in zip(names, table["above"])])
        word = np.concatenate([x[unpacked(at, np.int32)] for x, at in zip(names, table["word"])])
        counts = [unpacked(x, np.int64) for x in table["n"]]
        _, first, pair = np.unique(pair_hashes(above, word), return_index=True, return_inverse=True)
        n = np.bincount(pair, np.concatenate(counts)).astype(np.int64)
        more = n > 1
        code = np.where(more, np.cumsum(more) + 1, n).astype(np.int32)
        ends = np.cumsum([len(x) for x in counts])
        codes = [packed(code[np.sort(x)]) for x in np.split(pair, ends[:-1])]
        first, n = first[more], n[more]
        words, at = np.unique(np.concatenate([above[first], word[first]]), return_inverse=True)
        above_at, word_at = np.split(at.astype(np.int32), 2)
        columns = {
            "bucket": table["bucket"].combine_chunks()[:1], "words": pa.array([packed_words(words)]),
            **{name: pa.array([packed(np.bincount(x, 1 - n, len(words)).astype(float))]) for name, x in (("guests", word_at), ("own", above_at))},
            **{name: pa.array([packed(x)]) for name, x in (("above_at", above_at), ("word_at", word_at), ("n", n))},
            "blocks": listed(table["block"].combine_chunks()), "codes": listed(pa.array(codes, pa.binary())),
        }
        return pa.table(columns)

    return reduce(DataFrame.unionAll, [settled_lean(
        blocks.select("block", "learn", "lengths", "word_at", "words")
        .mapInArrow(partial(send, turn=turn), "bucket long, block long, words binary, above binary, word binary, n binary")
        .groupBy("bucket").applyInArrow(
            merge, "bucket long, words binary, guests binary, own binary, above_at binary, word_at binary, n binary, blocks array<long>, codes array<binary>",
        )
    ) for turn in range(turns)])


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so those of one block follow each other in the order of its hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample the tables of each dish: its customers come in one after the other and open a table
    in proportion to ``opening``, or join one in proportion to the customers there less the
    discount. While an eighth more customers come in, the odds are held."""
    shape = customers.shape
    customers, opening = customers.ravel(), np.broadcast_to(opening, shape).ravel()
    tables = np.minimum(customers, 1)
    live = np.flatnonzero(customers > 1)
    seated = np.ones(len(live), np.int64)
    while len(live):
        come = np.minimum(customers[live] - seated, np.maximum(seated // 8, 1))
        join = np.maximum(seated - discount * tables[live], 1e-9)
        tables[live] += rng.binomial(come, opening[live] / (opening[live] + join))
        seated += come
        going = seated < customers[live]
        live, seated = live[going], seated[going]
    return tables.reshape(shape)


def word_probabilities(count: np.ndarray, words: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """P(word | other) by the word's count, given how many words have it; a first count of 0
    stands for all unknown words together. Words of one count are exchangeable, so some copies of
    each stand for all of them."""
    customers = np.tile(count, (COPIES, 1))
    tables = np.minimum(customers, 1)
    mean = np.zeros(len(count))
    kinds = words[1:].sum() + 1
    for sweep in range(BURN_IN + SAMPLES):
        free = STRENGTH + discount * (tables.mean(0) * words).sum()
        tables = seat(customers, np.full(customers.shape, free / kinds), discount, rng)
        free = STRENGTH + discount * (tables.mean(0) * words).sum()
        if sweep >= BURN_IN:
            mean += (count - discount * tables.mean(0) + free / kinds) / (STRENGTH + (count * words).sum())
    return mean / SAMPLES


def tally(counts: DataFrame, seated: DataFrame) -> DataFrame:
    """For each word its count (``n``), its tables in all context restaurants, which are its
    ``guests`` in the parent, and the tables in its own restaurant (``own``). Both are its count less
    the customers of ``seated`` pairs who joined a table."""
    joined = each_word(seated, "double", "guests", "own").select("word", F.lit(0).alias("n"), "guests", "own")
    rows = counts.select("word", "n", F.col("n").cast("double").alias("guests"), F.col("n").cast("double").alias("own")).unionAll(joined)
    return settled_lean(rows.groupBy("word").agg(*(F.sum(x).alias(x) for x in ("n", "guests", "own"))))


def parent_of(words: DataFrame, discount: float) -> Parent:
    """The parent restaurant's probabilities, given every word's guests there."""
    table = words.groupBy(F.rint("guests").cast("long").alias("guests")).count().orderBy("guests").toArrow()
    guests, kinds = (np.append(0, table[x].to_numpy()).astype(np.int64) for x in ("guests", "count"))
    return Parent(guests, word_probabilities(guests, kinds, discount, np.random.default_rng(0)))


def ask(rows: DataFrame, key: str, words: DataFrame, buckets: int) -> DataFrame:
    """What the table of ``words`` knows of the words that each row lists. Both are dealt by ranges of
    hashes; a row asks each range once, for all its words there."""
    ranges = max(WORD_RANGES, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names = unpacked_words(batch["words"][row])
                at = bucket_of(names, ranges)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                asked = [packed_words(x) for x in np.split(names, first)[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), batch[key][row].as_py())), pa.array(at[first]), pa.array(asked, pa.binary())], names=[key, "range", "words"]
                )

    def reply(asked: pa.Table, known: pa.Table) -> pa.Table:
        names = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(names)
        names = np.append(names[order], np.uint64(2**64 - 1))  # where unknown words above all others are looked up
        values = np.pad([known[x].to_numpy()[order].astype(float) for x in ("n", "guests", "own")], ((0, 0), (0, 1)))
        found = []
        for wanted in map(unpacked_words, asked["words"]):
            at = np.searchsorted(names, wanted)
            found.append(packed(np.where(names[at] == wanted, values[:, at], 0)))
        return pa.table({key: asked[key], "range": asked["range"], "known": pa.array(found, pa.binary())})

    dealt = words.withColumn("range", F.shiftright(F.shiftrightunsigned("word", 32) * ranges, 32))
    return settled_lean(
        rows.select(key, "words").mapInArrow(send, f"{key} long, range long, words binary").groupBy("range")
        .cogroup(dealt.groupBy("range")).applyInArrow(reply, f"{key} long, range long, known binary")
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("range", "known"))).alias("known"))
    )


def answers(known: pa.Scalar) -> np.ndarray:
    """Each listed word's count, guests and own tables; 0 for unknown words."""
    parts = known.values if known.is_valid else []
    return np.concatenate([np.zeros((3, 0)), *(unpacked(x["known"], np.float64).reshape(3, -1) for x in parts)], axis=1)


def sweep(pairs: DataFrame, words: DataFrame, parent: Parent, discount: float, buckets: int) -> DataFrame:
    """The mean number of ``tables`` of the ``pairs`` in each bucket over newly sampled seatings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                above, word = (unpacked(batch[x][row], np.int32) for x in ("above_at", "word_at"))
                n = unpacked(batch["n"][row], np.int64)
                _, guests, own = answers(batch["known"][row])
                opening = (STRENGTH + discount * own[above]) * parent.of(guests)[word]
                rng = np.random.default_rng(batch["bucket"][row].as_py())
                tables = np.concatenate([
                    seat(np.tile(n[i:i + SEATED], (COPIES, 1)), opening[i:i + SEATED], discount, rng).mean(0) for i in range(0, len(n), SEATED)
                ] or [np.empty(0)])
                joined = [pa.array([packed(np.bincount(x, tables - n, len(own)).astype(float))]) for x in (word, above)]
                yield pa.RecordBatch.from_arrays(
                    [batch["bucket"].slice(row, 1), batch["words"].slice(row, 1), *joined, pa.array([packed(tables)])],
                    names=["bucket", "words", "guests", "own", "tables"],
                )

    rows = pairs.select("bucket", "words", "above_at", "word_at", "n")
    return settled_lean(
        rows.join(ask(rows, "bucket", words, buckets), "bucket", "left")
        .mapInArrow(run, "bucket long, words binary, guests binary, own binary, tables binary")
    )


class Model(NamedTuple):
    pairs: DataFrame  # buckets of counted pairs
    seated: DataFrame  # their tables
    words: DataFrame
    parent: Parent
    discount: float
    buckets: int


def fit(blocks: DataFrame) -> Model:
    """The model of the texts to learn from. A pair met once always has one table."""
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS
    counts = settled_lean(each_word(blocks, "long", "n").where("n > 0").groupBy("word").agg(F.sum("n").alias("n")))
    pairs = seated = count_pairs(blocks, buckets)
    single, double = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = float(np.clip(single / max(single + 2 * double, 1), 0.1, 0.9))
    words = tally(counts, seated)
    for _ in range(SWEEPS):
        seated = sweep(pairs, words, parent_of(words, discount), discount, buckets)
        words = tally(counts, seated)
    return Model(pairs, seated, words, parent_of(words, discount), discount, buckets)


def train(docs: DataFrame) -> tuple[DataFrame, DataFrame, Parent, float]:
    """The model of ``docs`` (``text``) as tables: the seated pairs, the tallied words, the parent's
    probabilities and the discount. Pairs met once are one row for each word ``above``, without a ``word``."""
    ship_package(docs.sparkSession)
    pairs, seated, words, parent, discount, _ = fit(token_blocks(docs.select(F.lit(0).alias("id"), "text", F.lit(True).alias("learn"), F.lit(False).alias("wanted"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names = unpacked_words(batch["words"][row]).view(np.int64)
                columns = [names[unpacked(batch[x][row], np.int32)] for x in ("above_at", "word_at")]
                columns += [unpacked(batch["n"][row], np.int64), unpacked(batch["tables"][row], np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["above", "word", "n", "tables"])

    more = pairs.join(seated.select("bucket", "tables"), "bucket").select("words", "above_at", "word_at", "n", "tables").mapInArrow(run, "above long, word long, n long, tables double")
    once = (
        words.select("word", "n").unionAll(more.select("above", -F.col("n"))).groupBy(F.col("word").alias("above")).agg(F.sum("n").alias("n"))
        .select("above", F.lit(None).cast("long").alias("word"), "n", F.col("n").cast("double").alias("tables"))
    )
    return more.unionAll(once), words, parent, discount


def perplexity_scores(
    docs: DataFrame, training: DataFrame | Column, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``: another table, or a
    condition on ``docs``, which saves reading and sending the texts twice.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts) and ``score``
    (log10 probability under the model; perplexity is ``10 ** (-score / n_tokens)``).

    A null or empty text is one end. Without training rows every token is unknown.
    """
    ship_package(docs.sparkSession)
    apart = isinstance(training, DataFrame)
    learn = F.lit(False) if apart else F.coalesce(training, F.lit(False))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), learn.alias("learn"), F.lit(True).alias("wanted"))
    id_type = texts.schema["id"].dataType.simpleString()
    if apart:
        texts = texts.unionAll(training.select(F.lit(None).cast(id_type), text, F.lit(True), F.lit(False)))
    blocks = token_blocks(texts)
    pairs, seated, words, parent, discount, buckets = fit(blocks)

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                n, tables = unpacked(batch["n"][row], np.int64), unpacked(batch["tables"][row], np.float64)
                seats = np.array([[0, 1, *n], [0, COPIES, *np.rint(tables * COPIES).astype(np.int64)]])
                for block, codes in zip(batch["blocks"][row].values, batch["codes"][row].values):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.as_py()]), batch["bucket"].slice(row, 1), pa.array([packed(seats[:, unpacked(codes, np.int32)])])], names=["block", "bucket", "seats"]
                    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norm = np.log10(total + BASE_PRIOR * (kinds + 1))
        for batch in batches:
            for row in range(len(batch)):
                names = unpacked_words(batch["words"][row])
                word, length = unpacked(batch["word_at"][row], np.int32), unpacked(batch["lengths"][row], np.int64)
                n, guests, own = answers(batch["known"][row])
                distinct, pair = np.unique(block_pairs(word), return_inverse=True)
                parts = sorted(batch["seats"][row].values, key=lambda x: x["bucket"].as_py())
                customers, tables = np.concatenate([unpacked(x["seats"], np.int64).reshape(2, -1) for x in parts], axis=1)
                share = np.empty(len(distinct))
                share[np.argsort(pair_hashes(names[distinct >> 32], names[distinct & 0xFFFFFFFF]))] = customers - discount * tables / COPIES
                above = np.append(word[-1], word[:-1])
                chance = (share[pair] + (STRENGTH + discount * own)[above] * parent.of(guests)[word]) / (STRENGTH + n[above])
                first = np.cumsum(length) - length
                known, base, score = (np.add.reduceat(x, first) for x in ((n > 0)[word].astype(np.int64), np.log10(n + BASE_PRIOR)[word], np.log10(chance)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][row].values, pa.array(length), pa.array(known), pa.array(np.full(len(length), total, np.int64)), pa.array(base - length * norm), pa.array(score)],
                    names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                ).filter(batch["wanted"][row].values)

    seats = settled_lean(
        pairs.select("bucket", "n", "blocks", "codes").join(seated.select("bucket", "tables"), "bucket")
        .mapInArrow(reply, "block long, bucket long, seats binary").groupBy("block").agg(F.collect_list(F.struct("bucket", "seats")).alias("seats"))
    )
    del pairs, seated  # here and below: their checkpoints are no longer needed
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = ask(blocks, "block", words, buckets)
    del words
    return settled_lean(
        blocks.select("block", "id", "wanted", "lengths", "word_at", "words").join(known, "block", "left").join(seats, "block")
        .mapInArrow(finish, f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("id", key)
    )
