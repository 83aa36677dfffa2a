"""As-of joins: for every question, the last event of its key before it.

All rows of a key could be sorted in one task, but a key may hold a large share of
the table. So time is cut into ranges: rows are sorted within their key and range,
and a summary of one row per key and range carries the last event of earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..stored_tables import written_once


def last_before(questions: DataFrame, events: DataFrame, keys: Sequence[str], width: int,
                inclusive: bool = False) -> DataFrame:
    """Add ``found`` to every question: the last event of its keys before it, or null.

    Both tables have the keys, which are never null, and ``at`` (long). A key has at
    most one event at a time. ``found`` is a struct of ``at`` and the event's other
    columns. ``width`` is the length of a range, in the unit of ``at``. An event at the
    time of the question counts if ``inclusive``.
    """
    keys = list(keys)
    own = [c for c in questions.columns if c not in (*keys, "at")]
    event = F.struct("at", *[c for c in events.columns if c not in (*keys, "at")])
    rows = written_once(
        questions.select(*keys, "at", F.struct(F.lit(1).alias("one"), *own).alias("asked"))
        .unionByName(events.select(*keys, "at", event.alias("event")), allowMissingColumns=True)
        .withColumn("span", F.floor(F.col("at") / width)), "as-of")
    order = F.col("asked").isNotNull() == F.lit(inclusive)  # false comes first
    seen = (Window.partitionBy(*keys, "span").orderBy("at", order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*keys).orderBy("span")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*keys, "span").agg(F.max("event").alias("event"))
               .select(*keys, "span", F.max("event").over(earlier).alias("carried")))
    return (rows.withColumn("seen", F.last("event", ignorenulls=True).over(seen))
            .where(F.col("asked").isNotNull()).join(carried, [*keys, "span"])
            .select(*keys, "at", *[F.col(f"asked.{c}").alias(c) for c in own],
                    F.coalesce("seen", "carried").alias("found")))
