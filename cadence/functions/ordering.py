"""Slices of an ordered column, for running totals without one global sort task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many cut points the slice is a tree of CASE expressions; beyond
# it, a binary search over a literal array in log2(n) steps.
CASE_TREE_LIMIT = 64


def count_at_most(cuts: list[float], x: Column) -> Column:
    """Number of the sorted `cuts` that are <= x: the 0-based slice of x."""
    if len(cuts) <= CASE_TREE_LIMIT:
        return _case_tree(cuts, x, 0, len(cuts))
    steps = max(1, (len(cuts)).bit_length())
    bounds = F.array(*[F.lit(float(c)) for c in cuts])

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = (lo < hi) & (F.element_at(bounds, mid + 1) <= x)
        go_left = (lo < hi) & ~(F.element_at(bounds, mid + 1) <= x)
        return F.struct(
            F.when(go_right, mid + 1).otherwise(lo).alias("lo"),
            F.when(go_left, mid).otherwise(hi).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.lit(len(cuts)).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def _case_tree(cuts: list[float], x: Column, lo: int, hi: int) -> Column:
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(F.lit(float(cuts[mid])) <= x, _case_tree(cuts, x, mid + 1, hi)).otherwise(_case_tree(cuts, x, lo, mid))
