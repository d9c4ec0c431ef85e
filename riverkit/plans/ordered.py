"""Running computations in arrival order that stay parallel under hot keys.

Several jobs need, per key and in arrival order, the previous row's value, a running
maximum or a running count: the jump alert, the running word count, watermarks (a running
maximum over *all* rows), run numbering for the rise alert. A window partitioned by the key
alone puts each key on one task, and one over no key at all puts everything on one task.

The scan below splits the order column into ranges ("buckets") and runs in two levels:

1. A window over ``(keys, bucket)`` gives each row its value within its bucket.
2. A per-``(keys, bucket)`` summary (last value, maximum, sum) is folded over the earlier
   buckets of the same key with a window over the summary, which holds at most one row per
   key and bucket.
3. The carried value joins back on ``(keys, bucket)`` and is combined with the in-bucket one.

The summary is computed from the already windowed rows, which are partitioned by
``(keys, bucket)``, so it needs no shuffle of its own, and the join back reuses that
partitioning. Without keys (a global running value) the summary has one row per bucket;
the bucket count is capped, which bounds what is broadcast back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET = "__bucket"
_FIRST = "__first_in_bucket"

# Upper bound on the number of order ranges; a global scan broadcasts one summary row per range.
MAX_BUCKETS = 1 << 16
# Rows per order range aimed for; a range of one hot key is at most this long.
ROWS_PER_BUCKET = 1 << 21


@dataclass(frozen=True)
class OrderRanges:
    """Equal-width ranges over an integer order column."""

    column: str
    origin: int
    width: int
    count: int

    def bucket(self) -> Column:
        return F.expr(f"(`{self.column}` - ({self.origin})) div {self.width}")

    def from_one_before(self) -> OrderRanges:
        """The same ranges with room in the first one for ``origin - 1``: the place of what came
        before all rows."""
        return replace(self, origin=self.origin - 1)


def order_ranges(
    df: DataFrame,
    column: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> OrderRanges:
    """Pick range width from the column's min, max and row count (one small aggregate)."""
    lo, hi, n = df.agg(F.min(column), F.max(column), F.count(F.col(column))).first()
    if n == 0 or lo is None:
        return OrderRanges(column, 0, 1, 1)
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    buckets = min(MAX_BUCKETS, max(min_buckets, math.ceil(n / rows_per_bucket), 1))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return OrderRanges(column, int(lo), int(width), int(math.ceil((hi - lo + 1) / width)))


@dataclass(frozen=True)
class Previous:
    """Value of ``expr`` on the previous row of the same key (null on a key's first row)."""

    name: str
    expr: Column


@dataclass(frozen=True)
class RunningMax:
    """Maximum of ``expr`` over the key's rows up to this one (``inclusive``) or before it."""

    name: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class RunningSum:
    """Sum of ``expr`` over the key's rows up to this one (``inclusive``) or before it."""

    name: str
    expr: Column
    inclusive: bool = True


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    ranges: OrderRanges,
    specs: list[Previous | RunningMax | RunningSum],
) -> DataFrame:
    """Add one column per spec, computed per key in ``order`` (unique within a key)."""
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = [(F.row_number().over(w) == F.lit(1)).alias(_FIRST)]
    summary_aggs = []
    for i, s in enumerate(specs):
        if isinstance(s, Previous):
            local_cols.append(F.lag(s.expr).over(w).alias(f"__in{i}"))
            local_cols.append(s.expr.alias(f"__v{i}"))
            at = F.col(order[0]) if len(order) == 1 else F.struct(*order)
            summary_aggs.append(F.max_by(f"__v{i}", at).alias(f"__s{i}"))
        elif isinstance(s, RunningMax):
            local_cols.append(F.max(s.expr).over(upto if s.inclusive else before).alias(f"__in{i}"))
            local_cols.append(s.expr.alias(f"__v{i}"))
            summary_aggs.append(F.max(f"__v{i}").alias(f"__s{i}"))
        elif isinstance(s, RunningSum):
            local_cols.append(F.sum(s.expr).over(upto if s.inclusive else before).alias(f"__in{i}"))
            local_cols.append(s.expr.alias(f"__v{i}"))
            summary_aggs.append(F.sum(f"__v{i}").alias(f"__s{i}"))
        else:
            raise TypeError(f"unknown scan spec {s!r}")

    windowed = df.withColumn(BUCKET, ranges.bucket()).select("*", *local_cols)

    ws = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(BUCKET)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, s in enumerate(specs):
        if isinstance(s, Previous):
            carry_cols.append(F.lag(f"__s{i}").over(ws).alias(f"__c{i}"))
        elif isinstance(s, RunningMax):
            carry_cols.append(F.max(f"__s{i}").over(earlier).alias(f"__c{i}"))
        else:
            carry_cols.append(F.sum(f"__s{i}").over(earlier).alias(f"__c{i}"))
    carried = windowed.groupBy(*part).agg(*summary_aggs).select(*part, *carry_cols)
    if not keys:
        # One row per order range, at most MAX_BUCKETS rows: safe to broadcast.
        carried = F.broadcast(carried)

    joined = windowed.join(carried, on=part, how="inner")
    out_cols = []
    for i, s in enumerate(specs):
        inner, carry = F.col(f"__in{i}"), F.col(f"__c{i}")
        if isinstance(s, Previous):
            value = F.when(F.col(_FIRST), carry).otherwise(inner)
        elif isinstance(s, RunningMax):
            value = F.greatest(carry, inner)
        else:
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
        out_cols.append(value.alias(s.name))
    helper = [BUCKET, _FIRST] + [f"__{p}{i}" for i in range(len(specs)) for p in ("in", "v", "c")]
    return joined.select(*[c for c in joined.columns if c not in helper], *out_cols)
