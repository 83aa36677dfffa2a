"""Activity, churn and ownership reports over the commits table.

Where a report needs per-commit totals, they are computed inside the commit's
own file array with higher-order functions, so no commit identity and no
extra shuffle are needed; repeated records count once per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .reports import NO_PROJECT, changes


def _sum_field(files: Column | str, field: str) -> Column:
    """Sum of one integer field over a file array, as a 64-bit integer."""
    return F.aggregate(files, F.lit(0).cast("bigint"),
                       lambda acc, f: acc + f[field].cast("bigint"))


def commit_size(files: Column | str = "files") -> Column:
    """Lines added plus removed over a commit's text-file changes; 0 for none."""
    return F.aggregate(files, F.lit(0).cast("bigint"),
                       lambda acc, f: acc + f["added"].cast("bigint") + f["removed"].cast("bigint"))


def enriched_file_changes(commits: DataFrame, tz: str = "UTC",
                          extensions: Sequence[str] = C.CODE_EXTENSIONS) -> DataFrame:
    """Every text-file change with story id, workspace, code-file flag and calendar month."""
    return changes(commits).select(
        "hash", "author", "path", "added", "removed",
        C.story_id("project", "story").alias("story_id"),
        C.workspace("path").alias("workspace"),
        C.is_of_type("path", extensions).alias("is_code"),
        C.year_in("time", tz).alias("year"),
        C.month_in("time", tz).alias("month"),
        C.month_name_in("time", tz).alias("month_name"))


def author_activity_per_month(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per author and month: commits, changed files and lines added and removed."""
    return (commits
            .select("author", C.year_in("time", tz).alias("year"),
                    C.month_in("time", tz).alias("month"),
                    F.size("files").alias("n"),
                    _sum_field("files", "added").alias("a"),
                    _sum_field("files", "removed").alias("r"))
            .groupBy("author", "year", "month")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum(F.col("n").cast("bigint")).alias("changes"),
                 F.sum("a").alias("added"), F.sum("r").alias("removed")))


def author_tenure(commits: DataFrame) -> DataFrame:
    """Per author: first and last commit, commits and months with activity (UTC)."""
    ym = C.year_in("time") * 100 + C.month_in("time")
    return (commits.select("author", "time", ym.alias("ym"))
            .groupBy("author")
            .agg(F.min("time").alias("first_commit"), F.max("time").alias("last_commit"),
                 F.count(F.lit(1)).alias("commits"),
                 F.count_distinct("ym").alias("active_months")))


def _workspace_totals(files: Column | str = "files") -> Column:
    """Per distinct non-null workspace of a commit: struct(workspace, added, removed)."""
    names = F.array_compact(F.array_distinct(F.transform(files, lambda f: C.workspace(f["path"]))))
    return F.transform(names, lambda w: F.struct(
        w.alias("workspace"),
        _sum_field(F.filter(files, lambda f: C.workspace(f["path"]) == w), "added").alias("added"),
        _sum_field(F.filter(files, lambda f: C.workspace(f["path"]) == w), "removed")
        .alias("removed")))


def churn_per_workspace_per_month(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per directory and month: commits touching it and lines added and removed there."""
    return (commits
            .select(C.year_in("time", tz).alias("year"), C.month_in("time", tz).alias("month"),
                    F.explode(_workspace_totals("files")).alias("w"))
            .groupBy(F.col("w.workspace").alias("workspace"), "year", "month")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum("w.added").alias("added"), F.sum("w.removed").alias("removed")))


def file_churn(commits: DataFrame) -> DataFrame:
    """Per file: changes, lines added and removed, and distinct authors."""
    return (changes(commits)
            .groupBy(F.col("path").alias("file"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.col("added").cast("bigint")).alias("added"),
                 F.sum(F.col("removed").cast("bigint")).alias("removed"),
                 F.count_distinct("author").alias("authors")))


def file_top_author(commits: DataFrame) -> DataFrame:
    """The author with the most changes to each file (ties: smallest name), with share."""
    per_author = (changes(commits)
                  .groupBy("path", "author").agg(F.count(F.lit(1)).alias("n")))
    return (per_author.groupBy(F.col("path").alias("file"))
            .agg(F.min_by("author", F.struct(-F.col("n"), F.col("author"))).alias("author"),
                 F.max("n").alias("author_changes"),
                 F.sum("n").alias("changes"))
            .select("file", "author", "author_changes", "changes",
                    (F.col("author_changes") / F.col("changes")).cast("double").alias("share")))


def top_changed_files_per_workspace(commits: DataFrame, k: int = 10) -> DataFrame:
    """The k most changed files of each directory, ranked 1..k without ties.

    The rank filter lets Spark cut each workspace to k rows inside every
    task before the shuffle by workspace, so a huge directory never reaches
    one task whole.
    """
    counts = (changes(commits)
              .select("path", C.workspace("path").alias("workspace"))
              .where(F.col("workspace").isNotNull())
              .groupBy("workspace", "path").agg(F.count(F.lit(1)).alias("changes")))
    w = Window.partitionBy("workspace").orderBy(F.desc("changes"), F.asc("path"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("workspace", F.col("rank").cast("int").alias("rank"),
                    F.col("path").alias("file"), "changes"))


def commits_per_weekday_hour(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Commits by day of week (1 = Monday) and hour of day in ``tz``."""
    t = C.local_time("time", tz)
    return (commits.select((F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour"))
            .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("commits")))


# Rename notations in numstat paths: 'prefix{old => new}suffix' and 'old => new'. Git
# puts the braces between slashes, so braces that stand there are looked for first.
BRACE_RENAMES = (r"^(?s)((?:.*/)?)\{(.*?) => (.*?)\}((?:/.*)?)\z",
                 r"^(?s)(.*)\{(.*?) => (.*?)\}(.*)\z")
ARROW = " => "


def _renamed(path: Column, side: int, plain: Column) -> Column:
    """One side of a rename: group 2 or 3 of the brace notation, else ``plain``."""
    found = plain
    for pattern in reversed(BRACE_RENAMES):
        whole = F.concat(*[F.regexp_extract(path, pattern, g) for g in (1, side, 4)])
        found = F.when(path.rlike(pattern), F.replace(whole, F.lit("//"), F.lit("/"))).otherwise(found)
    return found


def rename_old_path(path: Column) -> Column:
    return _renamed(path, 2, F.substring_index(path, ARROW, 1))


def rename_new_path(path: Column) -> Column:
    return _renamed(path, 3, F.substr(path, F.instr(path, ARROW) + len(ARROW)))


def file_renames(commits: DataFrame) -> DataFrame:
    """Renames recorded in changed paths, resolved to old and new paths."""
    x = changes(commits).where(F.col("path").contains(ARROW))
    return (x.select(rename_old_path(F.col("path")).alias("old_path"),
                     rename_new_path(F.col("path")).alias("new_path"), "time")
            .groupBy("old_path", "new_path")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def _project_label() -> Column:
    return F.coalesce(F.col("project"), F.lit(NO_PROJECT))


def commit_size_percentiles(commits: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of commit size per project.

    ``percentile_disc`` keeps one counter per distinct size and merges
    partial results, so a project with most of the commits is not sorted in
    one task.
    """
    sized = commits.select(_project_label().alias("project"), commit_size().alias("size"))
    pct = "percentile_disc({q}) WITHIN GROUP (ORDER BY size)"
    return (sized.groupBy("project")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.expr(pct.format(q=0.5)).cast("bigint").alias("p50"),
                 F.expr(pct.format(q=0.9)).cast("bigint").alias("p90"),
                 F.expr(pct.format(q=0.99)).cast("bigint").alias("p99"),
                 F.max("size").alias("max")))


def story_commit_span(commits: DataFrame) -> DataFrame:
    """Per story id named by commits: commits, authors and the time span."""
    return (commits.where(F.col("project").isNotNull())
            .select(C.story_id("project", "story").alias("story_id"), "author", "time")
            .groupBy("story_id")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.count_distinct("author").alias("authors"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .withColumn("span_seconds",
                        (F.unix_seconds("last_time") - F.unix_seconds("first_time"))
                        .cast("bigint")))


def commit_hash_conflicts(commits_with_origin: DataFrame) -> DataFrame:
    """Hashes whose copies disagree in content, with copies, versions and files."""
    version = F.struct("author", "time", "project", "story", "message", "files")
    return (commits_with_origin
            .groupBy("hash")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"),
                 F.count_distinct("log_file").alias("files"))
            .where(F.col("versions") >= 2))


def commits_deduplicated(commits_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per hash, kept from the earliest-landed file that holds it.

    Files missing from the listing count as latest; ties go to the smaller
    file name, then the earlier header line. ``min_by`` is merged partially,
    so a hash repeated in many files is no hot spot. Commit columns that the input
    lacks are not in the result either.
    """
    x = commits_with_origin.join(landed.select(F.col("path").alias("log_file"), "landed_at"),
                                 "log_file", "left")
    order = F.struct(F.col("landed_at").isNull(), F.col("landed_at"), F.col("log_file"),
                     F.col("first_line_no"))
    keep = [c for c in ("author", "time", "project", "story", "message", "files", "log_file")
            if c in x.columns]
    return (x.groupBy("hash").agg(F.min_by(F.struct(*keep), order).alias("k"))
            .select("hash", *[f"k.{c}" for c in keep]))


# 2000-01-01 00:00:00 UTC: commits dated earlier come from a bad clock.
EARLIEST_PLAUSIBLE_EPOCH = 946684800


def late_landed_files(commits_with_origin: DataFrame, landed: DataFrame,
                      max_delay_days: int = 90) -> DataFrame:
    """Commit-log files that landed long after the newest commit they hold.

    Commits before 2000 or after the file landed are bad clocks and ignored.
    """
    x = (commits_with_origin.select("log_file", "time")
         .join(landed.select(F.col("path").alias("log_file"), "landed_at"), "log_file", "inner")
         .where((F.col("time") >= F.timestamp_seconds(F.lit(EARLIEST_PLAUSIBLE_EPOCH)))
                & (F.col("time") <= F.col("landed_at"))))
    per_file = x.groupBy("log_file", "landed_at").agg(F.max("time").alias("newest_commit"))
    # Both instants are whole microseconds and landed_at is not earlier, so
    # integral division is the floor of the day count.
    delay = F.expr("(unix_micros(landed_at) - unix_micros(newest_commit)) div 86400000000")
    return (per_file.select("log_file", "landed_at", "newest_commit", delay.alias("delay_days"))
            .where(F.col("delay_days") > max_delay_days))
