"""Pairs of items that occur together, expanded from pre-aggregated item sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unordered_pairs(sorted_items: Column | str) -> Column:
    """All pairs (a, b) with a before b in an ascending, duplicate-free array.

    Returns array<struct<a, b>>; empty for fewer than two items.
    """
    s = F.col(sorted_items) if isinstance(sorted_items, str) else sorted_items
    n = F.size(s)
    firsts = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    nested = F.transform(firsts, lambda i: F.transform(
        F.slice(s, i + 1, F.greatest(n - i, F.lit(0))),
        lambda b: F.struct(F.element_at(s, i).alias("a"), b.alias("b"))))
    return F.when(n >= 2, F.flatten(nested)).otherwise(
        F.array().cast("array<struct<a:string,b:string>>"))
