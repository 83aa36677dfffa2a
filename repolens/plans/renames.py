"""Rename chains: attribute every historical path to the path it has today.

A file that arrives at a path by a rename leaves it with the first rename
recorded after that, so every rename event has at most one successor and
chains always go forward in time. Pointers to the last event of a chain double
in length each round, so a chain of any length takes logarithmically many
joins; the working table is checkpointed to the shared folder between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .activity import ARROW, rename_new_path, rename_old_path
from .reports import changes


def rename_events(commits: DataFrame) -> DataFrame:
    """Every rename once: src, dst and its time t in microseconds."""
    path = F.col("path")
    return (changes(commits).where(path.contains(ARROW))
            .select(rename_old_path(path).alias("src"), rename_new_path(path).alias("dst"),
                    F.unix_micros("time").alias("t")).where("src <> dst").distinct())


def with_successors(events: DataFrame) -> DataFrame:
    """Events with next: the first later rename away from the path they arrive at."""
    event = F.struct("t", "src", "dst")
    leaves = events.select(F.col("src").alias("path"), "t", event.alias("leaves"),
                           F.lit(None).cast("struct<t:bigint,src:string,dst:string>").alias("event"))
    arrives = events.select(F.col("dst").alias("path"), "t",
                            F.lit(None).cast("struct<t:bigint,src:string,dst:string>")
                            .alias("leaves"), event.alias("event"))
    later = Window.partitionBy("path").orderBy(F.desc("t")).rangeBetween(
        Window.unboundedPreceding, -1)
    return (leaves.unionByName(arrives).withColumn("next", F.min("leaves").over(later))
            .where("event is not null").select("event", "next"))


def rename_chains(commits: DataFrame) -> DataFrame:
    """Per renamed path: current_path at the end of its chain, hops and last_renamed.

    A path that was renamed several times, because it was created anew, is
    followed from its latest rename.
    """
    shared_dir(commits.sparkSession)
    at = (with_successors(rename_events(commits))
          .select("event", F.coalesce("next", "event").alias("last"),
                  F.col("next").isNotNull().cast("bigint").alias("steps"))).checkpoint()
    while True:
        ahead = at.select(F.col("event").alias("of"), F.col("last").alias("further"),
                          F.col("steps").alias("more"))
        moved = (at.join(ahead, F.col("last") == F.col("of"))
                 .select("event", F.col("further").alias("last"),
                         (F.col("steps") + F.when(F.col("event") == F.col("last"), 0)
                          .otherwise(F.col("more"))).alias("steps"),
                         (F.col("last") != F.col("further")).alias("moved"))).checkpoint()
        at = moved.drop("moved")
        if moved.where("moved").limit(1).count() == 0:
            break
    return (at.groupBy(F.col("event.src").alias("path"))
            .agg(F.max(F.struct("event", "last", "steps")).alias("e"))
            .select("path", F.col("e.last.dst").alias("current_path"),
                    (F.col("e.steps") + 1).alias("hops"),
                    F.timestamp_micros("e.last.t").alias("last_renamed")))
