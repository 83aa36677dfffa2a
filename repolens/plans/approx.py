"""Approximate reports for very large histories: one pass, bounded state per group.

Distinct authors use HyperLogLog++ sketches and percentiles use
Greenwald-Khanna summaries; both are merged from per-task partial results,
so a hot project or directory never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.heavy_hitters import frequent_items
from .activity import commit_size
from .reports import NO_PROJECT, author_workspaces, changes

# Relative standard deviation of the distinct-count sketches: about 1%, so
# 5% is five standard deviations; small counts are exact in the sparse form.
DEFAULT_RSD = 0.01
# Rank accuracy of the percentile summaries: rank error at most n / 10000.
DEFAULT_ACCURACY = 10000
ALL_PROJECTS = "*"


def approx_committers_per_workspace_per_month(commits: DataFrame, tz: str = "UTC",
                                              rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct authors per directory and month (1-12)."""
    x = author_workspaces(commits).select(
        "workspace", "author", C.year_in("time", tz).alias("year"),
        C.month_in("time", tz).alias("month"))
    return (x.groupBy("workspace", "year", "month")
            .agg(F.approx_count_distinct("author", rsd).alias("committers")))


def approx_distinct_authors(commits: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Exact commits and estimated distinct authors per project, plus all projects ('*')."""
    x = commits.select(F.coalesce("project", F.lit(NO_PROJECT)).alias("project"), "author")
    counts = (x.rollup("project")
              .agg(F.count(F.lit(1)).alias("commits"),
                   F.approx_count_distinct("author", rsd).alias("authors"))
              .select(F.coalesce("project", F.lit(ALL_PROJECTS)).alias("project"),
                      "commits", "authors"))
    # A table without commits has no groups, but still a total.
    none = commits.sparkSession.range(1).select(F.lit(ALL_PROJECTS), F.lit(0), F.lit(0))
    return counts.union(none).groupBy("project").agg(F.sum("commits").alias("commits"),
                                                     F.sum("authors").alias("authors"))


def approx_top_changed_files(commits: DataFrame, phi: float = 0.001,
                             eps: float = 0.0001) -> DataFrame:
    """Files with at least a ``phi`` share of all changes, counted within ``eps``."""
    return (frequent_items(changes(commits), "path", phi, eps)
            .select(F.col("item").alias("file"), F.col("n").alias("changes")))


def approx_commit_size_quantiles(commits: DataFrame,
                                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of commit size per project."""
    x = commits.select(F.coalesce("project", F.lit(NO_PROJECT)).alias("project"),
                       commit_size().alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (x.groupBy("project")
            .agg(F.count(F.lit(1)).alias("commits"), q.alias("q"))
            .select("project", "commits",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))
