"""Reports that link commits to the issues their subjects name.

A commit names an issue when its upper-cased key project and story equal
the issue's project and story exactly, so a lower-case 'jpn' issue is never
named. Commits are reduced to one row per key (or per key and file or
directory) before they meet the issues, so the joins move one row per key
rather than one per commit; a hot key such as an untracked story 0 is
thereby collapsed by partial aggregation, and adaptive execution may
broadcast the issue side when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.asof import last_before
from .issues import landing_order, with_landing
from .reports import changes

KEY = ("project", "story")
SUSPECT_RANGE = 90 * 86400  # seconds of a file's or repository's history sorted together
FIRST_CLOCK = 946684800  # 2000-01-01 UTC
KEY_SHARES = 16  # tasks that the changes naming one issue are spread over
BEFORE_ALL = -(1 << 50)  # seconds, earlier than any timestamp


def _commit_keys(commits: DataFrame) -> DataFrame:
    """Distinct (project, story) named by any commit."""
    return commits.where(F.col("project").isNotNull()).select(*KEY).distinct()


def commit_issue_links(commits: DataFrame, latest: DataFrame) -> DataFrame:
    """Every commit with a key, with the named issue's current type and resolution."""
    issues = latest.select(*KEY, "type", "status", F.lit(True).alias("linked"))
    return (commits.where(F.col("project").isNotNull())
            .select("hash", "time", *KEY)
            .join(issues, list(KEY), "left")
            .select("hash", "time", C.story_id("project", "story").alias("story_id"),
                    F.coalesce("linked", F.lit(False)).alias("linked"), "type", "status"))


def commits_naming_unknown_issues(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Keys named by commits that no issue export holds: how often and when."""
    named = (commits.where(F.col("project").isNotNull())
             .groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("commits"),
                  F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    known = issues.select(*KEY).distinct()
    return (named.join(known, list(KEY), "left_anti")
            .select(C.story_id("project", "story").alias("story_id"),
                    "commits", "first_time", "last_time"))


def issues_without_commits(latest: DataFrame, commits: DataFrame) -> DataFrame:
    """Current issues that no commit names."""
    return (latest.join(_commit_keys(commits), list(KEY), "left_anti")
            .select("project", "story", "type", "status"))


def _fix_keys(latest: DataFrame, type_: str) -> DataFrame:
    return (latest.where(F.col("type") == type_).select(*KEY).distinct()
            .withColumn("is_fix", F.lit(True)))


def with_fixes(counts: DataFrame, latest: DataFrame, type_: str, item: str) -> DataFrame:
    """Add is_fix (true or null) to counts per issue key and ``item``.

    Items share out the counts of each key, so that those of a hot key, or of commits
    without a key, do not all meet in one task.
    """
    fixes = _fix_keys(latest, type_).withColumn(
        "share_", F.explode(F.sequence(F.lit(0), F.lit(KEY_SHARES - 1))))
    return (counts.withColumn("share_", F.pmod(F.hash(item), F.lit(KEY_SHARES)))
            .join(fixes, [*KEY, "share_"], "left").drop("share_"))


def bug_fix_share_per_file(commits: DataFrame, latest: DataFrame,
                           type: str = "Defect") -> DataFrame:
    """Per file: changes, changes from defect-fixing commits, and their share."""
    per_key = (changes(commits)
               .groupBy("path", *KEY).agg(F.count(F.lit(1)).alias("n")))
    flagged = with_fixes(per_key, latest, type, "path")
    return (flagged.groupBy(F.col("path").alias("file"))
            .agg(F.sum("n").alias("changes"),
                 F.sum(F.when(F.col("is_fix"), F.col("n")).otherwise(0)).alias("fix_changes"))
            .withColumn("fix_share", (F.col("fix_changes") / F.col("changes")).cast("double")))


def bug_fix_share_per_workspace(commits: DataFrame, latest: DataFrame,
                                type: str = "Defect") -> DataFrame:
    """Per directory: commits touching it, those fixing defects, and the share."""
    ws = F.array_compact(F.array_distinct(F.transform("files.path", C.workspace)))
    per_key = (commits.select(*KEY, F.explode(ws).alias("workspace"))
               .groupBy("workspace", *KEY).agg(F.count(F.lit(1)).alias("n")))
    flagged = with_fixes(per_key, latest, type, "workspace")
    return (flagged.groupBy("workspace")
            .agg(F.sum("n").alias("commits"),
                 F.sum(F.when(F.col("is_fix"), F.col("n")).otherwise(0)).alias("fix_commits"))
            .withColumn("fix_share", (F.col("fix_commits") / F.col("commits")).cast("double")))


def defects_per_project_summary(latest: DataFrame, commits: DataFrame,
                                defect_type: str = "Defect",
                                fixed_status: str = "Fixed") -> DataFrame:
    """Per project: current issues, defects, fixed defects and defects with commits."""
    named = _commit_keys(commits).withColumn("named", F.lit(True))
    x = latest.join(named, list(KEY), "left")
    is_defect = F.col("type") == defect_type
    return (x.groupBy("project")
            .agg(F.count(F.lit(1)).alias("issues"),
                 F.count_if(is_defect).alias("defects"),
                 F.count_if(is_defect & (F.col("status") == fixed_status)).alias("fixed_defects"),
                 F.count_if(is_defect & F.coalesce("named", F.lit(False)))
                 .alias("defects_with_commits")))


# Tracker dates look like 'Tue, 03 Nov 2015 05:23:10 +0000'; the weekday is
# dropped before parsing, since Spark parses no weekday names.
CREATED_FORMAT = "dd MMM yyyy HH:mm:ss Z"


def created_time(created: str = "created"):
    """The export's created date as a timestamp; null when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(F.col(created), r"^\s*[A-Za-z]+,\s*", ""),
                              F.lit(CREATED_FORMAT))


def _latest_created(issues_with_origin: DataFrame, landed: DataFrame) -> DataFrame:
    """Key, type, status and creation time of every current issue, from its winning copy."""
    keep = F.struct("type", "status", "created")
    return (with_landing(issues_with_origin, landed)
            .groupBy(*KEY).agg(F.max_by(keep, landing_order()).alias("k"))
            .select(*KEY, "k.type", "k.status", created_time("k.created").alias("created")))


def issue_lead_time(issues_with_origin: DataFrame, landed: DataFrame,
                    commits: DataFrame) -> DataFrame:
    """Per current issue named by commits: hours from its creation to the first
    and last commit naming it.

    The issue's current copy is chosen as in the latest-state table; commits
    are reduced to one row per key before the join.
    """
    latest = _latest_created(issues_with_origin, landed)
    named = (commits.where(F.col("project").isNotNull())
             .groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("commits"),
                  F.min("time").alias("first_commit"), F.max("time").alias("last_commit")))

    def hours(c: str):
        return (F.unix_seconds(c) - F.unix_seconds("created")) / 3600.0

    return (latest.join(named, list(KEY), "inner")
            .select("project", "story", "type", "status", "created", "commits",
                    "first_commit", "last_commit",
                    hours("first_commit").alias("hours_to_first_commit"),
                    hours("last_commit").alias("hours_to_last_commit")))


def review_latency(issues_with_origin: DataFrame, landed: DataFrame,
                   commits: DataFrame) -> DataFrame:
    """Per current issue named by commits: seconds from its creation to the first and last."""
    times = issue_lead_time(issues_with_origin, landed, commits)
    return times.select(
        *KEY, "created", "first_commit", "last_commit",
        *[(F.unix_seconds(f"{end}_commit") - F.unix_seconds("created")).alias(f"seconds_to_{end}")
          for end in ("first", "last")])


def defect_suspect_commits(issues_with_origin: DataFrame, landed: DataFrame, commits: DataFrame,
                           type: str = "Defect") -> DataFrame:
    """Per defect and file changed to fix it: the last commit to the file before the report.

    A file's changes are reduced to one per second, the one with the smallest hash. A
    defect without a date asks for a commit before all others, and so finds none.
    """
    defects = (_latest_created(issues_with_origin, landed).where(F.col("type") == type)
               .select(*KEY, "created"))
    touched = changes(commits)
    fixes = (touched.where(F.col("project").isNotNull()).select(*KEY, "path").distinct()
             .join(defects, list(KEY))
             .select(C.story_id("project", "story").alias("story_id"), "path", "created",
                     F.coalesce(F.unix_seconds("created"), F.lit(BEFORE_ALL)).alias("at")))
    events = (touched.groupBy("path", F.unix_seconds("time").alias("at"))
              .agg(F.min("hash").alias("hash")))
    return (last_before(fixes, events, ["path"], SUSPECT_RANGE)
            .select("story_id", F.col("path").alias("file"), "created",
                    F.col("found.hash").alias("suspect_hash"),
                    F.timestamp_seconds("found.at").alias("suspect_time")))


def repository(log_file: str) -> Column:
    """The repository of a commit log: its name up to the first '-' or '.', without leading '_'."""
    return F.regexp_extract(log_file, r"^_*([^-.]*)", 1)


def release_notes(deduplicated: DataFrame, latest: DataFrame,
                  marker: str = "Bump-version-to-") -> DataFrame:
    """Per release: the issues whose commits it shipped, and since when they had waited.

    A release is a commit whose message starts with ``marker``. A commit ships in the
    first release of its repository at or after it; looked at backwards in time, that
    is the last release before the commit.
    """
    commits = deduplicated.select(
        repository("log_file").alias("repository"), "hash", "time",
        "message", *KEY, (-F.unix_seconds("time")).alias("at"))
    releases = (commits.where(F.startswith("message", F.lit(marker))).groupBy("repository", "at")
                .agg(F.min_by(F.struct("hash", "message"), "hash").alias("release")))
    waiting = (commits.where(F.col("project").isNotNull())
               .groupBy("repository", "at", *KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("time")))
    shipped = last_before(waiting, releases, ["repository"], SUSPECT_RANGE, inclusive=True)
    release = F.col("found.release")
    return (shipped.groupBy("repository", release["hash"].alias("release_hash"),
                            F.substr(release["message"], F.lit(len(marker) + 1)).alias("version"),
                            F.timestamp_seconds(-F.col("found.at")).alias("released_at"), *KEY)
            .agg(F.sum("n").alias("commits"), F.min("time").alias("first_commit"))
            .join(latest.select(*KEY, "type", "status"), list(KEY), "left")
            .select("repository", "release_hash", "version", "released_at",
                    C.story_id("project", "story").alias("story_id"), "type", "status",
                    "commits", "first_commit"))


def reworked_issues(issues_with_origin: DataFrame, landed: DataFrame, deduplicated: DataFrame,
                    status: str = "Fixed") -> DataFrame:
    """Issues that an export showed as fixed, with their commits up to then and after it.

    Commits dated before 2000 or after the landing of their log are bad clocks and left out.
    """
    fixed = (issues_with_origin.where(F.col("status") == status)
             .join(landed.select(F.col("path").alias("export_file"), "landed_at"), "export_file")
             .groupBy(*KEY).agg(F.min("landed_at").alias("fixed_at")))
    commits = (deduplicated.where(F.col("project").isNotNull())
               .join(landed.select(F.col("path").alias("log_file"), "landed_at"), "log_file", "left")
               .where((F.col("time") >= F.timestamp_seconds(F.lit(FIRST_CLOCK)))
                      & ~F.coalesce(F.col("time") > F.col("landed_at"), F.lit(False))))
    return (commits.select(*KEY, "time").join(fixed, list(KEY))
            .groupBy(*KEY, "fixed_at")
            .agg(F.count_if(F.col("time") <= F.col("fixed_at")).alias("commits_before"),
                 F.count_if(F.col("time") > F.col("fixed_at")).alias("commits_after"),
                 F.max("time").alias("last_commit")))


def linking_rate_per_author_month(commits: DataFrame, latest: DataFrame,
                                  tz: str = "UTC") -> DataFrame:
    """Per author and month: commits, those naming a key, those naming a known
    current issue, and both shares: how well work is linked to the tracker."""
    per_key = (commits
               .select("author", C.year_in("time", tz).alias("year"),
                       C.month_in("time", tz).alias("month"), *KEY)
               .groupBy("author", "year", "month", *KEY).agg(F.count(F.lit(1)).alias("n")))
    known = latest.select(*KEY).withColumn("known", F.lit(True))
    x = per_key.join(known, list(KEY), "left")
    return (x.groupBy("author", "year", "month")
            .agg(F.sum("n").alias("commits"),
                 F.sum(F.when(F.col("project").isNotNull(), F.col("n")).otherwise(0))
                 .alias("keyed_commits"),
                 F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("linked_commits"))
            .withColumn("key_share", (F.col("keyed_commits") / F.col("commits")).cast("double"))
            .withColumn("link_share", (F.col("linked_commits") / F.col("commits")).cast("double")))
