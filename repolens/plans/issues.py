"""Issue-side reports: the latest state of each issue and developer statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import graph
from ..operators.pairs import unordered_pairs

ISSUE_KEY = ("project", "story")


def with_landing(issues_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    return issues_with_origin.join(
        landed.select(F.col("path").alias("export_file"), "landed_at"), "export_file", "left")


def landing_order() -> Column:
    """Export order: files missing from the listing first, then by landing,
    file name and item position."""
    return F.struct(F.col("landed_at").isNotNull(), F.col("landed_at"),
                    F.col("export_file"), F.col("item_no"))


def issues_latest(issues_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per (project, story): the copy from the most recently landed export.

    ``max_by`` merges partial results per task, so an issue exported many
    times is never gathered in one place.
    """
    keep = F.struct("title", "type", "status", "devs", "export_file")
    return (with_landing(issues_with_origin, landed)
            .groupBy(*ISSUE_KEY).agg(F.max_by(keep, landing_order()).alias("k"))
            .select("project", "story", "k.title", "k.type", "k.status", "k.devs",
                    "k.export_file"))


STATE = ("title", "type", "status", "devs")


def issue_history(issues_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    """Every state that an issue had across exports, with the time it was valid.

    Copies are dated by the landing of their export; of those with one date the last
    counts. Equal states in a row are one version. The history follows from the set
    of exports alone, in whatever order or how often they are loaded.
    """
    state = F.struct(*STATE)
    dated = (with_landing(issues_with_origin, landed)
             .groupBy(*ISSUE_KEY, "landed_at")
             .agg(F.max_by(state, F.struct("export_file", "item_no")).alias("state")))
    in_time = Window.partitionBy(*ISSUE_KEY).orderBy(F.asc_nulls_first("landed_at"))
    before = F.lag("state").over(in_time)
    opened = (dated.withColumn("same", F.coalesce(before.eqNullSafe(F.col("state")), F.lit(False)))
              .where("not same"))
    return opened.select(*ISSUE_KEY, F.row_number().over(in_time).alias("version"),
                         *[F.col(f"state.{c}").alias(c) for c in STATE],
                         F.col("landed_at").alias("valid_from"),
                         F.lead("landed_at").over(in_time).alias("valid_to"))


def issue_status_changes(issues_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    """Issues whose resolution or developers differ between exports: first and last values."""
    version = F.struct("status", "devs")
    return (with_landing(issues_with_origin, landed)
            .groupBy(*ISSUE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"),
                 F.min_by(version, landing_order()).alias("first"),
                 F.max_by(version, landing_order()).alias("last"))
            .where(F.col("versions") > 1)
            .select("project", "story", "copies",
                    F.col("first.status").alias("first_status"),
                    F.col("last.status").alias("last_status"),
                    F.col("first.devs").alias("first_devs"),
                    F.col("last.devs").alias("last_devs")))


def developer_issue_counts(latest: DataFrame, fixed_status: str = "Fixed") -> DataFrame:
    """Per developer: current issues listed on, how many fixed and how many paired."""
    x = latest.select(
        F.explode(F.array_distinct("devs")).alias("dev"),
        (F.col("status") == fixed_status).alias("fixed"),
        (F.size("devs") >= 2).alias("paired"))
    return (x.groupBy("dev")
            .agg(F.count(F.lit(1)).alias("issues"),
                 F.count_if("fixed").alias("fixed"),
                 F.count_if("paired").alias("paired")))


def developer_pairs(latest: DataFrame) -> DataFrame:
    """How many current issues list each two developers together.

    Issues are first reduced to one row per distinct developer set with its
    number of issues, and only then expanded into pairs.
    """
    sets = (latest.select(F.array_sort(F.array_distinct("devs")).alias("team"))
            .where(F.size("team") >= 2)
            .groupBy("team").agg(F.count(F.lit(1)).alias("n")))
    return (sets.select(F.explode(unordered_pairs("team")).alias("p"), "n")
            .groupBy(F.col("p.a").alias("dev_a"), F.col("p.b").alias("dev_b"))
            .agg(F.sum("n").alias("issues")))


def issue_types_and_status_all_projects(issues: DataFrame) -> DataFrame:
    """Issue counts by project, type and resolution, with subtotals and a total."""
    keys = ["project", "type", "status"]
    counts = issues.rollup(*keys).agg(F.count(F.lit(1)).alias("total"))
    # A table without issues has no groups, but still a total.
    none = issues.sparkSession.range(1).select(*[F.lit(None).cast("string")] * 3, F.lit(0))
    return counts.union(none).groupBy(*keys).agg(F.sum("total").alias("total"))


def developer_pairing_teams(issues: DataFrame) -> DataFrame:
    """Teams: connected groups of developers listed together on any issue.

    Each issue links its developers to the smallest of them (a star, not all
    pairs); the components of that graph are the teams.
    """
    devs = F.array_distinct(F.col("devs"))
    listed = issues.where(F.size(devs) >= 1).select(devs.alias("d"))
    nodes = listed.select(F.explode("d").alias("node"))
    edges = (listed.where(F.size("d") >= 2)
             .select(F.array_min("d").alias("src"), F.explode("d").alias("dst"))
             .where(F.col("src") != F.col("dst")))
    comps = graph.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("dev"), F.col("component").alias("team"),
                        F.col("size").alias("team_size"))
