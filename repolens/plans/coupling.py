"""Files and directories that change together in the same commit.

Commits are first reduced to one row per distinct set of changed paths (or
directories) with the number of commits that have it, so repeated records and
recurring change sets are expanded into pairs once. For file pairs, paths
that occur in fewer than ``min_commits`` commits cannot be in a reported pair
and are removed before any pair is formed; the rest are numbered. The numbers
fall into groups, and every pair of groups is a cell. Each cell gets its part of
every change set and counts its pairs where it forms them, so pairs are never
shuffled, and a commit with thousands of files spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import graph
from ..operators.pairs import unordered_pairs
from ..session import shared_dir

DEFAULT_BLOCK = 1 << 20  # pairs that one task counts, about


def _cells(sets: DataFrame) -> DataFrame:
    """The parts of weighted sets (parts, w) that meet in each cell (g, h): numbers x and y."""
    first = sets.select("w", "parts", F.explode("parts").alias("p"))
    both = first.select("w", "p", F.explode(F.filter(
        "parts", lambda q: q["g"] >= F.col("p.g"))).alias("q"))
    return both.select(F.col("p.g").alias("g"), F.col("q.g").alias("h"), "w",
                       F.col("p.x").alias("x"), F.col("q.x").alias("y")).where(
        "g < h or size(x) > 1")


def co_changed_file_pairs(commits: DataFrame, min_commits: int = 5,
                          block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pairs of paths changed together in at least ``min_commits`` commits.

    There are as many cells as give each about ``block`` pairs to count.
    """
    shared_dir(commits.sparkSession)
    sets = (commits.select(F.array_sort(F.array_distinct("files.path")).alias("s"))
            .where(F.size("s") >= 2)
            .groupBy("s").agg(F.count(F.lit(1)).alias("w"))
            .withColumn("set_id", F.monotonically_increasing_id()).checkpoint())
    members = sets.select("set_id", "w", F.explode("s").alias("path"))
    total = sets.agg(F.sum(F.size("s") * (F.size("s") - F.lit(1.0)) / 2)).first()[0] or 0
    groups = math.ceil(math.sqrt(2 * total / block)) or 1
    # Written once, so that the numbers stay the same wherever they are used.
    numbered = (members.groupBy("path").agg(F.sum("w").alias("n"))
                .where(F.col("n") >= min_commits)
                .select("path", F.monotonically_increasing_id().alias("id")).checkpoint())
    kept = (members.join(numbered, "path")
            .groupBy("set_id", "w", (F.col("id") % groups).alias("g"))
            .agg(F.collect_list("id").alias("x"))
            .groupBy("set_id", "w").agg(F.collect_list(F.struct("g", "x")).alias("parts")))
    # A pair lies in one cell only, so the cells count their pairs without another shuffle.
    pairs = (_cells(kept).repartition(groups * (groups + 1) // 2, "g", "h")
             .select("g", "h", "w", "y", F.explode("x").alias("a"))
             .select("g", "h", "w", "a", F.explode("y").alias("b"))
             .where("g < h or a < b")
             .groupBy("g", "h", "a", "b").agg(F.sum("w").alias("commits"))
             .where(F.col("commits") >= min_commits))
    named = pairs.join(numbered.toDF("path_a", "a"), "a").join(numbered.toDF("path_b", "b"), "b")
    return named.select(F.least("path_a", "path_b").alias("file_a"),
                        F.greatest("path_a", "path_b").alias("file_b"), "commits")


def _workspace_sets(commits: DataFrame) -> DataFrame:
    ws = F.array_sort(F.array_compact(F.array_distinct(F.transform("files.path", C.workspace))))
    return commits.select(ws.alias("s"))


def workspace_coupling(commits: DataFrame) -> DataFrame:
    """Pairs of directories changed in the same commit, and how many commits did so."""
    return _coupled(_workspace_sets(commits).where(F.size("s") >= 2)
                    .groupBy("s").agg(F.count(F.lit(1)).alias("w")))


def _coupled(sets: DataFrame) -> DataFrame:
    return (sets.select(F.explode(unordered_pairs("s")).alias("p"), "w")
            .groupBy(F.col("p.a").alias("workspace_a"), F.col("p.b").alias("workspace_b"))
            .agg(F.sum("w").alias("commits")))


def workspace_coupling_components(commits: DataFrame, min_commits: int = 50) -> DataFrame:
    """Clusters of directories linked by at least ``min_commits`` shared commits."""
    shared_dir(commits.sparkSession)
    sets = _workspace_sets(commits).groupBy("s").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    nodes = sets.select(F.explode("s").alias("node"))
    edges = (_coupled(sets).where(F.col("commits") >= min_commits)
             .select(F.col("workspace_a").alias("src"), F.col("workspace_b").alias("dst")))
    comps = graph.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("workspace"), F.col("component").alias("cluster"),
                        F.col("size").alias("cluster_size"))
