"""Frequent items with bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters over its rows, folding in one Arrow
batch at a time: batch counts are added to the summary and, when more than
``k`` counters remain, the (k+1)-th largest count is subtracted from all and
non-positive counters are dropped. Every subtraction removes at least k+1
times its amount of mass, so a task undercounts any item by at most
n_task / (k + 1). Summaries of all tasks are summed by item; the total
undercount is at most N / (k + 1) <= eps * N for k = ceil(1 / eps), and no
item is ever overcounted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

_TOTAL = "__total__"


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            items = b["item"]
            total += len(items)
            counts = items.value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"item": summary.index.astype(object), "n": summary.values,
                            "kind": "item"})
        yield pd.concat([out, pd.DataFrame({"item": [None], "n": [total], "kind": [_TOTAL]})],
                        ignore_index=True)
    return run


def frequent_items(items: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Items with frequency at least ``phi`` of all rows, within ``eps``.

    Returns item and n: every item with exact count f >= phi * N is listed,
    none with f < (phi - eps) * N is, and f - eps * N <= n <= f. The only
    shuffle carries at most ceil(1 / eps) counters per task.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = int(math.ceil(1.0 / eps))
    x = items.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    shared_dir(items.sparkSession)
    # The summaries hold at most k counters per task; writing them once to the
    # shared folder lets the total and the filter read them without a second
    # pass over the data.
    summaries = x.mapInPandas(_summarise(k), "item string, n long, kind string").checkpoint()
    merged = summaries.groupBy("kind", "item").agg(F.sum("n").alias("n"))
    total = merged.where(F.col("kind") == _TOTAL).select(F.sum("n")).scalar()
    return (merged.where((F.col("kind") == "item") & (F.col("n") >= total * F.lit(phi - eps)))
            .select("item", "n"))
