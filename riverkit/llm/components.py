"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riverkit.llm.frames import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes (``id``) and the smallest node each can reach (``component_id``), from links ``a``-``b``.

    A distributed union-find: every round hangs each node's larger neighbours under the smallest
    one (a large star), then each node and its smaller neighbours under the smallest of them (a
    small star), until nothing changes, which takes a number of rounds logarithmic in the longest
    chain. No node's neighbours are ever gathered. Nodes without a link to another are left out.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))

    links = settled(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        roots = smallest(large)
        small = large.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = settled(small.union(roots.select("a", "root")).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
