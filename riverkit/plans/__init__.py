"""Hand-written plan shapes that Catalyst cannot derive on its own (ordered scans under skew)."""

from riverkit.plans.joins import small
from riverkit.plans.ordered import (
    OrderRanges, Previous, RunningMax, RunningSum, order_ranges, ordered_scan,
)

__all__ = ["OrderRanges", "Previous", "RunningMax", "RunningSum", "order_ranges", "ordered_scan", "small"]
