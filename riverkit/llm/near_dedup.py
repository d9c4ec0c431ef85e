"""Near duplicates: documents whose sets of word shingles overlap almost wholly.

SuperMinHash signatures propose pairs by banding, the full shingle sets confirm them, and
connected components group the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riverkit.llm.components import connected_components
from riverkit.llm.frames import settled, sized
from riverkit.llm.words import mix, slices, word_hashes
from riverkit.session import ship_package

# 30 bands of 7 miss a pair of similarity 0.85 once in 100,000 and propose one of 0.3 once in 150.
BANDS = 30
ROWS = 7

SHINGLE_SLICE_BYTES = 1 << 19
SHINGLE_BITS = np.uint64(48)

# The most frequent shingles, which are put last when sets are compared by their rarest ones.
# This only orders shingles: a smaller table leaves more pairs to confirm and loses none.
COMMON_SHINGLES = 100_000


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 48-bit hashes, and each set's
    bounds. A text with fewer words has its whole sequence as its one shingle, an empty one none."""
    words, bounds = word_hashes(column)
    n = np.diff(bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), count)
    ends = np.cumsum(count)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - count), count)
    last = np.repeat(bounds[1:], count)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < last
        word = words[np.where(inside, at + k, 0)]
        value = np.where(inside, mix(value * np.uint64(3) + word), value)
    value = np.sort((owner << SHINGLE_BITS) | (value >> (np.uint64(64) - SHINGLE_BITS)))
    value = value[np.append(True, value[1:] != value[:-1])] if len(value) else value
    found = np.searchsorted(value >> SHINGLE_BITS, np.arange(len(n) + 1, dtype=np.uint64))
    return value & np.uint64((1 << 48) - 1), found


def super_minhash(values: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One SuperMinHash signature of ``slots`` numbers per set.

    Each element deals its ranks 0, 1, 2, ... to the slots in the order of a random permutation,
    and a slot keeps its smallest rank plus fraction. Rank j is dealt only in sets that still have
    a slot above j: sets much larger than ``slots`` need one or two.
    """
    sets = len(bounds) - 1
    signature = np.full((sets, slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for rank in range(slots):
        draw = mix(values + np.uint64(0x9E3779B97F4A7C15 * (rank + 1) % 2**64))
        place = rank + ((draw >> np.uint64(32)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = place
        else:
            row = np.arange(len(values))
            slot = order[row, place].astype(np.int64)
            order[row, place] = order[row, rank]
        np.minimum.at(
            signature.reshape(-1), owner * slots + slot,
            np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF)),
        )
        going = (signature.max(1) >= np.uint64((rank + 1) << 32))[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(going.sum()), 1))
            order[np.arange(len(order)), place[going]] = 0
        elif not going.all():
            order = order[going]
        values, owner = values[going], owner[going]
    return signature


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document (``id``, ``text``): the number of its shingles, a 128-bit digest of the set and one
    hash per band. Documents without words have no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHINGLE_SLICE_BYTES):
            values, bounds = shingle_sets(part["text"], size)
            count = np.diff(bounds)
            digests = []
            for seed in (1, 2):
                sums = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(mix(values + np.uint64(seed << 50)), out=sums[1:])
                digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            signature = super_minhash(values, bounds, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(count), 1))
            for k in range(ROWS):
                bands = mix(bands * np.uint64(3) + signature[:, :, k])
            offsets = np.concatenate(([0], np.cumsum(np.where(count, BANDS, 0))))
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"], pa.array(count, pa.int64()),
                    *map(pa.array, digests),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), bands[count > 0].ravel().view(np.int64)),
                ],
                names=["id", "n", "digest", "twin", "bands"],
            )

    return docs.mapInArrow(run, "id long, n long, digest long, twin long, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document (``id``, ``text``), all of its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHINGLE_SLICE_BYTES):
            values, bounds = shingle_sets(part["text"], size)
            shingles = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays([part["id"], shingles], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose full sets share ``percent`` of their union or more."""
    ids = settled(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = settled(full_sets(docs.join(sized(ids), "id", "left_semi"), size))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def rarest_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document, those of its ``n`` shingles that can be the first it shares with a similar set,
    with their positions ``at``, when all sets are in one order that begins with rare shingles."""
    counts = full_sets(docs, size).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    common = counts.where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow().sort_by("shingle")
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["shingle"].to_numpy().astype(np.uint64), common["count"].to_numpy())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = shared.value
        for part in slices(batches, "text", SHINGLE_SLICE_BYTES):
            values, bounds = shingle_sets(part["text"], size)
            n = np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            rank = np.zeros(len(values), np.int64)
            if len(known):
                near = np.minimum(np.searchsorted(known, values), len(known) - 1)
                rank = np.where(known[near] == values, often[near], 0)
            values = values[np.lexsort((values, rank, owner))]
            at = np.arange(len(values)) - bounds[owner]
            first = at * 100 <= n[owner] * (100 - percent)
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(owner[first])), *map(pa.array, (n[owner[first]], values[first].view(np.int64), at[first]))],
                names=["id", "n", "shingle", "at"],
            )

    return docs.mapInArrow(run, "id long, n long, shingle long, at long")


def pairs_between_groups(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents in different groups (``id``, ``component``) that may be similar.

    Similar sets share at least ``percent / (100 + percent)`` of their summed sizes. The first
    shingle they share, rare ones first, therefore stands near the front of both, and nearest in the
    smaller one. Texts that have only a common passage in common differ in rare shingles, so
    they never meet, however many they are.
    """
    groups = sized(groups)
    rare = settled(rarest_shingles(docs.join(groups, "id", "left_semi"), size, percent).join(groups, "id"))
    small = rare.where(F.col("at") * (100 + percent) <= F.col("n") * (100 - percent))
    large = rare.select("shingle", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "at", "component")))
    most = F.least(F.col("n") - F.col("at"), F.col("n2") - F.col("at2"))
    return (
        small.join(large, "shingle").where("n <= n2 and component <> component2")
        .where(most * (100 + percent) >= (F.col("n") + F.col("n2")) * percent)
        .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """For every document its number of distinct shingles (``n_shingles``), its group
    (``component_id``: the smallest id it is linked to, directly or through others) and whether it
    is the one that stays (``kept``).

    Two documents are linked if their sets of ``size``-word shingles share ``percent`` or more of
    their union. Documents with the same set count once, as a class named by its smallest id. In
    every bucket of a band the classes are first compared with one of them, which settles most
    groups of copies. Of the buckets that still hold several groups, all pairs are compared whose
    rarest shingles allow the similarity. Nothing is capped. A pair of similarity 0.85 goes unproposed once in 100,000.

    A null or empty text has no shingles and stays alone. Ids are whole numbers; rows with a null
    id keep a null ``component_id`` and stay. Rows that repeat an id share its group.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = settled(signatures(docs, size))
    classes = settled(
        signed.where("n > 0 and id is not null").groupBy("digest", "twin", "n")
        .agg(F.min("id").alias("class"), F.first("bands").alias("bands"))
    )
    members = classes.select(F.explode("bands").alias("bucket"), "class", "n")
    shared = members.groupBy("bucket").agg(F.min("class").alias("centre"), F.count("*").alias("size")).where("size > 1")
    buckets = settled(members.join(shared, "bucket").select("bucket", "centre", "class", "n"))

    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    sizes = classes.select(F.col("class").alias("centre"), F.col("n").alias("m"))
    stars = buckets.where("class <> centre").select("centre", "class", "n").distinct().join(sizes, "centre").where(alike)
    stars = settled(stars.select(F.col("centre").alias("a"), F.col("class").alias("b")))
    links = settled(confirmed(stars, docs, size, percent))
    groups = connected_components(links)

    # What the stars left open: buckets that still hold several groups.
    placed = buckets.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "bucket", "class", F.coalesce("component_id", "class").alias("component")
    )
    open_ = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = settled(placed.join(open_.select("bucket"), "bucket").select(F.col("class").alias("id"), "component").distinct())
    # A star's centre has the smaller id, as ``a`` has here.
    rest = pairs_between_groups(left, docs, size, percent).join(stars, ["a", "b"], "left_anti")
    more = settled(confirmed(settled(rest), docs, size, percent))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "digest", "twin", "n", F.coalesce("component_id", "class").alias("component_id")
    )
    found = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.select("id", "n", "digest", "twin").join(named, ["digest", "twin", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), found.alias("component_id"),
        F.col("id").eqNullSafe(found).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **how: int) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns unchanged."""
    dropped = settled(near_duplicates(docs, key, text, **how).where(~F.col("kept")).select(key))
    return docs.join(sized(dropped), key, "left_anti").select(docs.columns)
