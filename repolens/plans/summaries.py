"""The built-in reports as summaries that can be kept and updated.

A summary holds counts per key. Summaries of disjoint sets of files add up to the
summary of all of them, and rows that are taken back are subtracted, so a report
is kept current by counting new rows only. ``n`` counts what a key stands for; a
key whose ``n`` falls to zero is gone. Distinct lists are kept the same way: each
member with its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from . import reports as R

SUMS = ("n", "added", "removed", "paired", "solo")


class Part(NamedTuple):
    """One kept summary: the table that it counts, and how."""
    table: str
    count: Callable[..., DataFrame]


class Summary(NamedTuple):
    """A report's parts, and the report from the merged parts. All take the report's parameters."""
    parts: Sequence[Part]
    report: Callable[..., DataFrame]


def merged(counts: Sequence[DataFrame]) -> DataFrame:
    """The sum of several summaries of one kind."""
    rows = reduce(DataFrame.unionByName, counts)
    sums = [c for c in rows.columns if c in SUMS]
    keys = [c for c in rows.columns if c not in SUMS]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where("n <> 0")


def running_totals(counts: DataFrame, step: str, steps: Iterable[int]) -> DataFrame:
    """Per key, the sums of the summaries up to each of ``steps``; ``total_at`` reads one."""
    sums = [c for c in counts.columns if c in SUMS]
    keys = [c for c in counts.columns if c not in (*SUMS, step)]
    return counts.groupBy(*keys).agg(*[
        F.struct(*[F.sum(F.when(F.col(step) <= n, F.col(c))).alias(c) for c in sums])
        .alias(f"until_{n}") for n in steps])


def total_at(totals: DataFrame, n: int) -> DataFrame:
    """The summary up to step ``n``, as ``merged`` gives it."""
    keys = [c for c in totals.columns if not c.startswith("until_")]
    return totals.select(*keys, f"until_{n}.*").where("n <> 0")


def subtracted(counts: DataFrame) -> DataFrame:
    """A summary that takes away what ``counts`` adds."""
    return counts.select(*[(-F.col(c)).alias(c) if c in SUMS else c for c in counts.columns])


def _count(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _ranked(*keys: str) -> Callable[..., DataFrame]:
    """A report that is its summary, largest counts first."""
    return lambda s, **_: (s.select(*keys, F.col("n").alias("checkins"))
                           .orderBy(F.desc("checkins"), *keys))


def _named(column: str, missing: str):
    return F.coalesce(column, F.lit(missing)).alias(column)


def _workspaces(commits: DataFrame) -> DataFrame:
    ws = F.array_distinct(F.transform("files.path", C.workspace))
    return _count(commits.select("project", F.explode(ws).alias("workspace")),
                  "workspace", "project")


def _modifications(commits: DataFrame) -> DataFrame:
    return (R.changes(commits).groupBy("author")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("added").cast("long")).alias("added"),
                 F.sum(F.col("removed").cast("long")).alias("removed")))


def _pairing(issues: DataFrame, project: str = "BLINK", status: str = "Fixed") -> DataFrame:
    """Per developer: entries in paired issues of the project, and issues worked alone."""
    devs = F.coalesce("devs", F.array().cast("array<string>"))
    in_pair = (F.col("project") == project) & (F.col("status") == status) & (F.size(devs) >= 2)
    return (issues.where(in_pair | (F.size(devs) == 1))
            .select(F.explode(devs).alias("user"), in_pair.cast("long").alias("p"))
            .where(F.col("user").isNotNull())
            .groupBy("user").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("paired"),
                                 F.sum(1 - F.col("p")).alias("solo")))


def _copies(summary: DataFrame) -> DataFrame:
    return summary.withColumnRenamed("n", "copies")


def _counted(copies: DataFrame) -> DataFrame:
    return copies.withColumnRenamed("copies", "n")


SUMMARIES: Mapping[str, Summary] = {
    "number_of_commits": Summary(
        [Part("commits", lambda c: _count(c))],
        lambda s: s.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checkins"))),
    "checkins_per_author": Summary([Part("commits", lambda c: _count(c, "author"))],
                                   _ranked("author")),
    "modifications_per_author": Summary(
        [Part("commits", _modifications)],
        lambda s: s.select("author", "added", "removed").orderBy(
            F.desc(F.col("added") + F.col("removed")), "author")),
    "checkins_per_project": Summary(
        [Part("commits", lambda c: _count(c, "project"))],
        lambda s: _ranked("project")(s.withColumn("project", _named("project", R.NO_PROJECT)))),
    "commits_per_workspace": Summary(
        [Part("commits", _workspaces)],
        lambda s: _ranked("workspace")(
            s.groupBy("workspace").agg(F.sum("n").alias("n"))
            .withColumn("workspace", _named("workspace", R.NO_WORKSPACE)))),
    "commits_per_workspace_per_project": Summary(
        [Part("commits", _workspaces)],
        lambda s: _ranked("workspace", "project")(
            s.where(F.col("workspace").isNotNull())
            .withColumn("project", _named("project", R.NO_PROJECT)))),
    "committers_per_workspace": Summary(
        [Part("commits", lambda c: _count(R.author_workspaces(c), "workspace", "author"))],
        lambda s: R.listed_committers(s)),
    "committers_per_workspace_per_month": Summary(
        [Part("commits", lambda c, tz="UTC": _count(
            R.committer_months(c, tz), "workspace", "author", "year", "month_no"))],
        lambda s, **_: R.counted_committers(s)),
    "most_changed_code_files": Summary(
        [Part("commits", lambda c, extensions=C.CODE_EXTENSIONS: _count(
            R.changes(c).where(C.is_of_type("path", extensions)), F.col("path").alias("file")))],
        _ranked("file")),
    "times_author_modified_file": Summary(
        [Part("commits", lambda c: _count(R.changes(c), F.col("path").alias("file"), "author"))],
        _ranked("file", "author")),
    "stories_touching_files": Summary(
        [Part("commits", lambda c, workspace="pacman", names=R.DEFAULT_FILE_NAMES: _count(
            R.file_stories(c, workspace, names), "file", "story"))],
        lambda s, **_: R.listed_stories(s)),
    "issue_types_and_status": Summary(
        [Part("issues", lambda i, project="JPN": _count(
            i.where(F.col("project") == project), "type", "status"))],
        lambda s, **_: (s.select("type", "status", F.col("n").alias("total"))
                        .orderBy(F.desc("total"), "type", "status"))),
    "pairing_rate": Summary(
        [Part("issues", lambda i, status="Fixed": _count(
            i.where(F.col("status") == status), "project",
            (F.coalesce(F.size("devs"), F.lit(0)) >= 2).alias("pairing")))],
        lambda s, **_: (s.select("project", "pairing", F.col("n").alias("nstories"))
                        .orderBy("project", "pairing"))),
    "stories_paired": Summary(
        [Part("issues", _pairing)],
        lambda s, **_: (s.where("paired > 0 and solo > 0")
                        .select("user", F.col("paired").alias("paired_stories"),
                                F.col("solo").alias("solo_stories")).orderBy("user"))),
    "checkins_per_story": Summary(
        [Part("commits", lambda c, project="JPN", **_: R.commits_per_story(c, project)),
         Part("issues", lambda i, project="JPN", type="Defect", status="Fixed": _counted(
             R.defect_copies(i, project, type, status)))],
        lambda named, defects, **_: R.defect_checkins(named, _copies(defects))),
    "most_modified_files_in_bug_fixes": Summary(
        [Part("commits", lambda c, project="JPN", **_: R.story_files(c, project)),
         Part("issues", lambda i, project="JPN", type="Defect", **_: _counted(
             R.story_copies(i, project, type)))],
        lambda files, defects, untracked_story=0, **_: R.defect_files(
            files, _copies(defects), untracked_story)),
}
