"""Shards of nearly equal size, by histogram sort.

The rows are put in order of a hash key. Where to cut that order is found by counting the exact
bytes below candidate boundaries in all partitions at once and refining the candidates around
each cut, until every cut is close enough. Only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, functions as F

from riverkit.llm.frames import settled, sized

# Hex digits by which a round refines its candidates: 256 for each open cut.
STEP = 2
DIGITS = 32

# Part of a shard by which a cut may be off, rather than go through a group of equal texts. The first
# half of a key's digits is the group's. Groups of less than 1 % of a shard are never cut.
GROUP_TOLERANCE = 0.005

# Rows that are numbered together.
BLOCK_ROWS = 100_000


def find_cuts(rows: DataFrame, total: int, shards: int, tolerance: float) -> list[str]:
    """Keys at which the 2nd, 3rd, ... shard begins, for rows of ``place`` and ``size``."""
    cuts: dict[int, str] = {}
    open_ = {k: ("", 0) for k in range(1, shards)}
    for width in range(STEP, DIGITS + STEP, STEP):
        if not open_:
            break
        parents = {prefix for prefix, _ in open_.values()}
        bins = (
            rows.where(F.substring("place", 1, width - STEP).isin(list(parents)))
            .groupBy(F.substring("place", 1, width).alias("bin")).agg(F.sum("size").alias("bytes")).collect()
        )
        below = defaultdict(list)
        for row in sorted(bins):
            below[row.bin[:-STEP]].append(row)
        for k, (prefix, before) in list(open_.items()):
            edges = [before, *accumulate((x.bytes for x in below[prefix]), initial=before)][1:]
            goal = total * k / shards
            at = min(max(bisect_right(edges, goal) - 1, 0), len(edges) - 2)
            name = below[prefix][at].bin
            near = min(edges[at], edges[at + 1], key=lambda x: abs(x - goal))
            allowed = max(tolerance, GROUP_TOLERANCE) if width == DIGITS // 2 else tolerance
            if abs(near - goal) <= allowed * total / shards or width == DIGITS:
                # "~" follows every hex digit, so it puts the cut behind the bin.
                cuts[k] = name if near == edges[at] else name + "~"
                del open_[k]
            else:
                open_[k] = (name, edges[at])
    return [cuts[k] for k in sorted(cuts)]


def balanced_shards(
    docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text", tolerance: float = 0.001
) -> DataFrame:
    """The documents with their ``size`` (UTF-8 bytes of the text plus 1), ``shard`` (from 0) and
    ``slot`` (a gapless number from 0 within the shard).

    Every cut is off by at most ``tolerance`` of a shard, or by half a row where one row is longer
    than that. Equal texts lie next to each other in the order. They share a shard unless that would put
    a cut off by more than ``GROUP_TOLERANCE``. Slots follow a hash, which shuffles each shard. A null text has
    size 1; rows that repeat an id and text stay together. An empty table gives an empty result.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    body = F.coalesce(F.col(text), F.lit(""))
    ident = F.md5(F.coalesce(F.col(key).cast("string"), F.lit("")))
    new = {
        "_place": F.concat(F.substring(F.md5(body), 1, DIGITS // 2), F.substring(ident, 1, DIGITS // 2)),
        "size": F.octet_length(body).cast("long") + 1,
        "_block": F.conv(F.substring(ident, 17, 15), 16, 10).cast("long"),
    }
    rows = settled(docs.select(*(x.alias(name) for name, x in new.items())).withColumnRenamed("_place", "place"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = find_cuts(rows, total, shards, tolerance) if count else []
    blocks = count // shards // BLOCK_ROWS + 1

    def placed(df: DataFrame, place: str) -> DataFrame:
        shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda x: x <= F.col(place))) if cuts else F.lit(0)
        return df.withColumns({"shard": shard.cast("int"), "_block": F.col("_block") % blocks})

    counts = placed(rows, "place").groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.expr("sum(_rows) over (partition by shard order by _block rows between unbounded preceding and 1 preceding)"), F.lit(0))
    offsets = settled(counts.select("shard", "_block", before.alias("_before")))
    number = F.expr("row_number() over (partition by shard, _block order by _place)")
    return (
        placed(docs.withColumns(new), "_place").withColumn("_number", number)
        .join(sized(offsets), ["shard", "_block"])
        .select(*docs.columns, "size", "shard", (F.col("_before") + F.col("_number") - 1).alias("slot"))
    )
