"""The sixteen built-in reports over the commits and issues tables.

Each report is a function from DataFrames to a lazy DataFrame ending in its
display order; parameters default to the project's usual settings. Grouped
counts run as partial plus final aggregation, joins aggregate first so that
only one row per key crosses the shuffle, and ties in the display order are
broken by the key columns, ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

NO_PROJECT = "-none-"
NO_WORKSPACE = "-unknown-"
DEFAULT_FILE_NAMES = ("ProductUpdateController", "ProductService", "ProductDataService")


def changes(commits: DataFrame) -> DataFrame:
    """Commits with their file changes flattened: one row per text-file change."""
    return commits.select("hash", "author", "time", "project", "story",
                          F.inline("files"))


def number_of_commits(commits: DataFrame) -> DataFrame:
    """Total number of commits; one row even when there are none."""
    return commits.agg(F.count(F.lit(1)).alias("checkins"))


def checkins_per_author(commits: DataFrame) -> DataFrame:
    """Commits per author, merges and binary-only commits included."""
    return (commits.groupBy("author").agg(F.count(F.lit(1)).alias("checkins"))
            .orderBy(F.desc("checkins"), "author"))


def modifications_per_author(commits: DataFrame) -> DataFrame:
    """Lines added and removed per author, over text-file changes."""
    return (changes(commits).groupBy("author")
            .agg(F.sum(F.col("added").cast("bigint")).alias("added"),
                 F.sum(F.col("removed").cast("bigint")).alias("removed"))
            .orderBy(F.desc(F.col("added") + F.col("removed")), "author"))


def checkins_per_project(commits: DataFrame) -> DataFrame:
    """Commits per project named in the subject; '-none-' for no key."""
    return (commits.groupBy("project").agg(F.count(F.lit(1)).alias("checkins"))
            .select(F.coalesce("project", F.lit(NO_PROJECT)).alias("project"), "checkins")
            .orderBy(F.desc("checkins"), "project"))


def _commit_workspaces(commits: DataFrame) -> DataFrame:
    """One row per commit and distinct workspace of its text-file changes.

    Distinct is taken inside each commit's array, before any shuffle; a null
    workspace (root-level files) is kept as one element.
    """
    ws = F.array_distinct(F.transform("files.path", C.workspace))
    return commits.select("project", F.explode(ws).alias("workspace"))


def commits_per_workspace(commits: DataFrame) -> DataFrame:
    """Commits touching each top-level directory; root files count as '-unknown-'."""
    return (_commit_workspaces(commits)
            .groupBy("workspace").agg(F.count(F.lit(1)).alias("checkins"))
            .select(F.coalesce("workspace", F.lit(NO_WORKSPACE)).alias("workspace"), "checkins")
            .orderBy(F.desc("checkins"), "workspace"))


def commits_per_workspace_per_project(commits: DataFrame) -> DataFrame:
    """Commits per top-level directory and project; root files dropped."""
    return (_commit_workspaces(commits)
            .where(F.col("workspace").isNotNull())
            .groupBy("workspace", "project").agg(F.count(F.lit(1)).alias("checkins"))
            .select("workspace", F.coalesce("project", F.lit(NO_PROJECT)).alias("project"),
                    "checkins")
            .orderBy(F.desc("checkins"), "workspace", "project"))


def author_workspaces(commits: DataFrame) -> DataFrame:
    """One row per commit and distinct non-null workspace, with author and time."""
    return (commits
            .select("author", "time",
                    F.explode(F.array_compact(F.array_distinct(
                        F.transform("files.path", C.workspace)))).alias("workspace")))


def committers_per_workspace(commits: DataFrame) -> DataFrame:
    """Distinct authors per top-level directory, with their sorted names.

    Authors are made distinct per (workspace, author) first, so the list
    built per workspace is bounded by its number of distinct authors.
    """
    return listed_committers(author_workspaces(commits).select("workspace", "author").distinct())


def listed_committers(pairs: DataFrame) -> DataFrame:
    """The report of committers per workspace from its distinct (workspace, author) pairs."""
    return (pairs.groupBy("workspace")
            .agg(F.count(F.lit(1)).alias("n_committers"),
                 F.array_join(F.array_sort(F.collect_list("author")), ", ").alias("committers"))
            .orderBy(F.desc("n_committers"), "workspace"))


def committers_per_workspace_per_month(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct authors per top-level directory and calendar month in ``tz``."""
    return counted_committers(committer_months(commits, tz))


def committer_months(commits: DataFrame, tz: str) -> DataFrame:
    """Who committed to which workspace in which month: one row per commit and workspace."""
    return author_workspaces(commits).select(
        "workspace", "author",
        C.year_in("time", tz).alias("year"), C.month_in("time", tz).alias("month_no"))


def counted_committers(months: DataFrame) -> DataFrame:
    """The report of committers per workspace and month from ``committer_months``."""
    return (months.groupBy("workspace", "year", "month_no")
            .agg(F.count_distinct("author").alias("committers"))
            .orderBy("workspace", "year", "month_no")
            .select("workspace", "year",
                    F.date_format(F.make_date("year", "month_no", F.lit(1)), "MMM").alias("month"),
                    "committers"))


def most_changed_code_files(commits: DataFrame,
                            extensions: Sequence[str] = C.CODE_EXTENSIONS) -> DataFrame:
    """Changes per source-code file, paths verbatim."""
    return (changes(commits).where(C.is_of_type("path", extensions))
            .groupBy(F.col("path").alias("file")).agg(F.count(F.lit(1)).alias("checkins"))
            .orderBy(F.desc("checkins"), "file"))


def times_author_modified_file(commits: DataFrame) -> DataFrame:
    """Changes per file and author, over all text files."""
    return (changes(commits)
            .groupBy(F.col("path").alias("file"), "author")
            .agg(F.count(F.lit(1)).alias("checkins"))
            .orderBy(F.desc("checkins"), "file", "author"))


def stories_touching_files(commits: DataFrame, workspace: str = "pacman",
                           names: Sequence[str] = DEFAULT_FILE_NAMES) -> DataFrame:
    """For matching files of one directory, the distinct story ids that changed them."""
    return listed_stories(file_stories(commits, workspace, names).distinct())


def file_stories(commits: DataFrame, workspace: str, names: Sequence[str]) -> DataFrame:
    """File and story id of every keyed change to a matching file."""
    name_match = F.lit(False)
    for n in names:
        name_match = name_match | F.col("path").contains(n)
    return (changes(commits)
            .where(F.col("project").isNotNull() & (C.workspace("path") == workspace) & name_match)
            .select(F.col("path").alias("file"), C.story_id("project", "story").alias("story")))


def listed_stories(pairs: DataFrame) -> DataFrame:
    """The report of stories per file from its distinct (file, story) pairs."""
    return (pairs.groupBy("file")
            .agg(F.array_join(F.array_sort(F.collect_list("story")), ", ").alias("stories"))
            .orderBy("file"))


def issue_types_and_status(issues: DataFrame, project: str = "JPN") -> DataFrame:
    """Issues of one project counted by type and resolution."""
    return (issues.where(F.col("project") == project)
            .groupBy("type", "status").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), "type", "status"))


def _paired(devs_col: str = "devs"):
    return F.coalesce(F.size(devs_col), F.lit(0)) >= 2


def pairing_rate(issues: DataFrame, status: str = "Fixed") -> DataFrame:
    """Per project, resolved issues worked by two or more developers and by fewer."""
    return (issues.where(F.col("status") == status)
            .groupBy("project", _paired().alias("pairing"))
            .agg(F.count(F.lit(1)).alias("nstories"))
            .orderBy("project", "pairing"))


def stories_paired(issues: DataFrame, project: str = "BLINK", status: str = "Fixed") -> DataFrame:
    """Per developer: paired issues of one project, and issues worked alone anywhere.

    Both sides are aggregated to one row per developer before the join.
    """
    paired = (issues
              .where((F.col("project") == project) & (F.col("status") == status) & _paired())
              .select(F.explode("devs").alias("user"))
              .groupBy("user").agg(F.count(F.lit(1)).alias("paired_stories")))
    solo = (issues.where(F.coalesce(F.size("devs"), F.lit(0)) == 1)
            .select(F.get("devs", 0).alias("user"))
            .groupBy("user").agg(F.count(F.lit(1)).alias("solo_stories")))
    return (paired.join(solo, "user", "inner")
            .select("user", "paired_stories", "solo_stories")
            .orderBy("user"))


def defect_copies(issues: DataFrame, project: str, type_: str, status: str) -> DataFrame:
    """The defects of one project with one status, and how often each was exported."""
    return (issues.where((F.col("project") == project) & (F.col("type") == type_)
                         & (F.col("status") == status))
            .groupBy("project", "story").agg(F.count(F.lit(1)).alias("copies")))


def commits_per_story(commits: DataFrame, project: str) -> DataFrame:
    return (commits.where(F.col("project") == project)
            .groupBy("story").agg(F.count(F.lit(1)).alias("n")))


def checkins_per_story(commits: DataFrame, issues: DataFrame, project: str = "JPN",
                       type: str = "Defect", status: str = "Fixed") -> DataFrame:
    """Commits naming each fixed defect of one project; 0 for defects none names.

    A defect named by commits gives one row whatever its number of exported
    copies; an unnamed one gives a zero row per copy. Both sides are reduced
    to one row per story before the join.
    """
    return defect_checkins(commits_per_story(commits, project),
                           defect_copies(issues, project, type, status))


def defect_checkins(named: DataFrame, defects: DataFrame) -> DataFrame:
    """The report of commits per defect from the counts of both sides."""
    joined = defects.join(named, "story", "left")
    rows = F.when(F.col("n").isNotNull(), F.lit(1)).otherwise(F.col("copies").cast("int"))
    return (joined
            .select(C.story_id("project", "story").alias("story"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("checkins"),
                    rows.alias("rows"))
            .select("story", "checkins",
                    F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("_one"))
            .drop("_one")
            .orderBy(F.desc("checkins"), "story"))


def most_modified_files_in_bug_fixes(commits: DataFrame, issues: DataFrame,
                                     project: str = "JPN", type: str = "Defect",
                                     untracked_story: int = 0) -> DataFrame:
    """Changes per file in commits that name a defect of one project.

    Defects match the project ignoring case and the type exactly, any
    resolution, plus an untracked story that always counts. Each exported
    copy of a defect counts its commits' files again, so the defects are
    reduced to a multiplicity per story and the file counts are weighted by
    it, instead of joining every copy against every commit.
    """
    return defect_files(story_files(commits, project), story_copies(issues, project, type),
                        untracked_story)


def story_files(commits: DataFrame, project: str) -> DataFrame:
    """Changes per story and file in commits of one project, whatever its case."""
    return (changes(commits).where(F.upper("project") == project.upper())
            .groupBy("story", F.col("path").alias("file")).agg(F.count(F.lit(1)).alias("n")))


def story_copies(issues: DataFrame, project: str, type_: str) -> DataFrame:
    """Stories of one project and type, and how often each was exported."""
    return (issues.where((F.upper("project") == project.upper()) & (F.col("type") == type_))
            .groupBy("story").agg(F.count(F.lit(1)).alias("copies")))


def defect_files(per_story: DataFrame, copies: DataFrame, untracked_story: int) -> DataFrame:
    """The report of files changed by bug fixes from the counts of both sides."""
    untracked = per_story.sparkSession.range(1).select(
        F.lit(untracked_story).cast("int").alias("story"), F.lit(1).cast("long").alias("copies"))
    defects = copies.unionByName(untracked).groupBy("story").agg(F.sum("copies").alias("copies"))
    return (per_story.join(defects, "story", "inner")
            .groupBy("file").agg(F.sum(F.col("n") * F.col("copies")).alias("checkins"))
            .orderBy(F.desc("checkins"), "file"))
