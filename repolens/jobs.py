"""Jobs over an export folder: each takes a session and the folder holding the raw tables.

The folder holds ``log_lines``, ``tracker_items`` and ``landed_files`` as
Parquet tables. Every job parses what it needs and returns a lazy DataFrame;
nothing is collected to the driver. Parameters default to the usual settings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import pseudonyms
from . import publish as P
from . import stored_tables
from .functions import columns as C
from .plans import activity as A
from .plans import approx as AP
from .plans import completeness as CM
from .plans import coupling as CP
from .plans import issues as I
from .plans import learning as ML
from .plans import links as L
from .plans import people as PE
from .plans import renames as RN
from .plans import reports as R
from .sources import commit_log as CL
from .sources import export_folder as X
from .sources import issue_export as IE
from .sources import raw_files as RF


def commits_table(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return CL.ingest_commit_log(X.read_log_lines(spark, folder), strict)


def issues_table(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return IE.ingest_issue_export(X.read_tracker_items(spark, folder), strict)


def commits_origin_table(spark: SparkSession, folder: str) -> DataFrame:
    return CL.commits_with_origin(X.read_log_lines(spark, folder))


def _issues_origin_table(spark: SparkSession, folder: str) -> DataFrame:
    return IE.issues_with_origin(X.read_tracker_items(spark, folder))


def _deduplicated_table(spark: SparkSession, folder: str, *unused: str) -> DataFrame:
    """One row per commit hash, without the ``unused`` columns, which are then not shuffled."""
    return A.commits_deduplicated(commits_origin_table(spark, folder).drop(*unused),
                                  X.read_landed_files(spark, folder))


def latest_issues_table(spark: SparkSession, folder: str) -> DataFrame:
    return I.issues_latest(IE.issues_with_origin(X.read_tracker_items(spark, folder)),
                           X.read_landed_files(spark, folder))


# Ingest and the export folder.

def _kept(df: DataFrame, folder: str, name: str, target: str | None) -> DataFrame:
    location = target or stored_tables.default_location(df.sparkSession, folder, name)
    return stored_tables.write_version(df, location)


def _ingested(parsed: DataFrame, folder: str, name: str, columns: Sequence[str],
              quarantine: Sequence[str], target: str | None) -> tuple[DataFrame, DataFrame]:
    """Parse once, write the valid rows and the quarantine, and return both read back."""
    parsed = parsed.persist()
    bad = _kept(parsed.where(F.col("reason").isNotNull()).select(*quarantine), folder,
                f"{name}_quarantine", target and f"{target.rstrip('/')}_quarantine")
    good = _kept(parsed.where(F.col("reason").isNull()).select(*columns), folder, name, target)
    parsed.unpersist()
    return good, bad


def ingest_commit_log(spark: SparkSession, folder: str, strict: bool = False,
                      target: str | None = None) -> DataFrame:
    """Write the commits table and, beside it, its quarantine; return the commits read back.

    ``strict`` fails on invalid records instead. The quarantine of ``target`` is
    the table ``<target>_quarantine``.
    """
    lines = X.read_log_lines(spark, folder)
    if strict:
        return _kept(commits_table(spark, folder, strict), folder, "commits", target)
    return _ingested(CL.parsed_commit_records(lines, with_text=True), folder, "commits",
                     CL.COMMIT_COLUMNS, CL.QUARANTINE_COLUMNS, target)[0]


def ingest_issue_export(spark: SparkSession, folder: str, strict: bool = False,
                        target: str | None = None) -> DataFrame:
    """Write the issues table and, beside it, its quarantine; return the issues read back.

    ``strict`` fails on invalid items instead. The quarantine of ``target`` is
    the table ``<target>_quarantine``.
    """
    if strict:
        return _kept(issues_table(spark, folder, strict), folder, "issues", target)
    items = IE.select_tracker_items(X.read_tracker_items(spark, folder))
    return _ingested(IE.parse_items(items), folder, "issues", IE.ISSUE_COLUMNS,
                     IE.QUARANTINE_COLUMNS, target)[0]


def ingest_raw_export_folder(spark: SparkSession, folder: str,
                             target: str | None = None) -> DataFrame:
    """Load a folder of raw exports into stored commits and issues tables.

    ``folder`` holds the files as git and the tracker wrote them; it may be any path
    or URI. The tables ``commits`` and ``issues`` and their quarantines are written
    under ``target``. Returns one row per read file, empty ones included: path, kind,
    records (its commits or issues) and invalid (its records or items in quarantine).
    """
    sources = (
        ("commits", RF.parsed_commit_files(spark, folder, with_text=True), "log_file",
         CL.COMMIT_COLUMNS, CL.QUARANTINE_COLUMNS),
        ("issues", RF.parsed_issue_files(spark, folder), "export_file", IE.ISSUE_COLUMNS,
         IE.QUARANTINE_COLUMNS))
    counts = []
    for name, parsed, origin, columns, quarantine in sources:
        place = target and f"{target.rstrip('/')}/{name}"
        for rows, kind in zip(_ingested(parsed, folder, name, (*columns, origin), quarantine,
                                        place), ("records", "invalid")):
            counts.append(rows.select(F.col(origin).alias("path"), F.lit(kind).alias("kind")))
    found = counts[0].union(counts[1]).union(counts[2]).union(counts[3]).groupBy("path").agg(
        F.count_if(F.col("kind") == "records").alias("records"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"))
    return (RF.export_files(spark, folder).join(found, "path", "left")
            .fillna(0, ["records", "invalid"]))


def commit_record_quarantine(spark: SparkSession, folder: str,
                             target: str | None = None) -> DataFrame:
    """Write the table of invalid commit records; return it read back."""
    return _kept(CL.commit_record_quarantine(X.read_log_lines(spark, folder)), folder,
                 "commits_quarantine", target)


def issue_item_quarantine(spark: SparkSession, folder: str,
                          target: str | None = None) -> DataFrame:
    """Write the table of invalid issue items; return it read back."""
    return _kept(IE.issue_item_quarantine(X.read_tracker_items(spark, folder)), folder,
                 "issues_quarantine", target)


def export_files_read(spark: SparkSession, folder: str,
                      suffixes: Sequence[str] = X.DEFAULT_SUFFIXES) -> DataFrame:
    return X.export_files_read(X.read_landed_files(spark, folder), suffixes)


def unread_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return X.unread_export_files(X.read_landed_files(spark, folder),
                                 X.read_log_lines(spark, folder),
                                 X.read_tracker_items(spark, folder))


def file_changes(spark: SparkSession, folder: str) -> DataFrame:
    return CL.file_changes(commits_table(spark, folder))


def issue_developers(spark: SparkSession, folder: str) -> DataFrame:
    return IE.issue_developers(issues_table(spark, folder))


def ingest_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return CL.ingest_file_summary(X.read_log_lines(spark, folder))


# The sixteen reports.

def number_of_commits(spark: SparkSession, folder: str) -> DataFrame:
    return R.number_of_commits(commits_table(spark, folder))


def checkins_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return R.checkins_per_author(commits_table(spark, folder))


def modifications_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return R.modifications_per_author(commits_table(spark, folder))


def checkins_per_project(spark: SparkSession, folder: str) -> DataFrame:
    return R.checkins_per_project(commits_table(spark, folder))


def commits_per_workspace(spark: SparkSession, folder: str) -> DataFrame:
    return R.commits_per_workspace(commits_table(spark, folder))


def commits_per_workspace_per_project(spark: SparkSession, folder: str) -> DataFrame:
    return R.commits_per_workspace_per_project(commits_table(spark, folder))


def committers_per_workspace(spark: SparkSession, folder: str) -> DataFrame:
    return R.committers_per_workspace(commits_table(spark, folder))


def committers_per_workspace_per_month(spark: SparkSession, folder: str,
                                       tz: str = "UTC") -> DataFrame:
    return R.committers_per_workspace_per_month(commits_table(spark, folder), tz)


def most_changed_code_files(spark: SparkSession, folder: str,
                            extensions: Sequence[str] = C.CODE_EXTENSIONS) -> DataFrame:
    return R.most_changed_code_files(commits_table(spark, folder), extensions)


def times_author_modified_file(spark: SparkSession, folder: str) -> DataFrame:
    return R.times_author_modified_file(commits_table(spark, folder))


def stories_touching_files(spark: SparkSession, folder: str, workspace: str = "pacman",
                           names: Sequence[str] = R.DEFAULT_FILE_NAMES) -> DataFrame:
    return R.stories_touching_files(commits_table(spark, folder), workspace, names)


def issue_types_and_status(spark: SparkSession, folder: str, project: str = "JPN") -> DataFrame:
    return R.issue_types_and_status(issues_table(spark, folder), project)


def pairing_rate(spark: SparkSession, folder: str, status: str = "Fixed") -> DataFrame:
    return R.pairing_rate(issues_table(spark, folder), status)


def stories_paired(spark: SparkSession, folder: str, project: str = "BLINK",
                   status: str = "Fixed") -> DataFrame:
    return R.stories_paired(issues_table(spark, folder), project, status)


def checkins_per_story(spark: SparkSession, folder: str, project: str = "JPN",
                       type: str = "Defect", status: str = "Fixed") -> DataFrame:
    return R.checkins_per_story(commits_table(spark, folder), issues_table(spark, folder),
                                project, type, status)


def most_modified_files_in_bug_fixes(spark: SparkSession, folder: str, project: str = "JPN",
                                     type: str = "Defect", untracked_story: int = 0) -> DataFrame:
    return R.most_modified_files_in_bug_fixes(commits_table(spark, folder),
                                              issues_table(spark, folder),
                                              project, type, untracked_story)


# Activity, churn and ownership.

def enriched_file_changes(spark: SparkSession, folder: str, tz: str = "UTC",
                          extensions: Sequence[str] = C.CODE_EXTENSIONS) -> DataFrame:
    return A.enriched_file_changes(commits_table(spark, folder), tz, extensions)


def author_activity_per_month(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return A.author_activity_per_month(commits_table(spark, folder), tz)


def author_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return A.author_tenure(commits_table(spark, folder))


def churn_per_workspace_per_month(spark: SparkSession, folder: str,
                                  tz: str = "UTC") -> DataFrame:
    return A.churn_per_workspace_per_month(commits_table(spark, folder), tz)


def file_churn(spark: SparkSession, folder: str) -> DataFrame:
    return A.file_churn(commits_table(spark, folder))


def file_top_author(spark: SparkSession, folder: str) -> DataFrame:
    return A.file_top_author(commits_table(spark, folder))


def top_changed_files_per_workspace(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return A.top_changed_files_per_workspace(commits_table(spark, folder), k)


def commits_per_weekday_hour(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return A.commits_per_weekday_hour(commits_table(spark, folder), tz)


def file_renames(spark: SparkSession, folder: str) -> DataFrame:
    return A.file_renames(commits_table(spark, folder))


def commit_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.commit_size_percentiles(commits_table(spark, folder))


def story_commit_span(spark: SparkSession, folder: str) -> DataFrame:
    return A.story_commit_span(commits_table(spark, folder))


def commit_hash_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return A.commit_hash_conflicts(commits_origin_table(spark, folder))


def commits_deduplicated(spark: SparkSession, folder: str,
                         target: str | None = None) -> DataFrame:
    """Write the commits table with one row per hash; return it read back."""
    rows = A.commits_deduplicated(commits_origin_table(spark, folder),
                                  X.read_landed_files(spark, folder))
    return _kept(rows, folder, "commits_deduplicated", target)


def late_landed_files(spark: SparkSession, folder: str, max_delay_days: int = 90) -> DataFrame:
    return A.late_landed_files(commits_origin_table(spark, folder),
                               X.read_landed_files(spark, folder), max_delay_days)


def incomplete_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Log exports that lack commits which other exports hold."""
    return CM.incomplete_exports(commits_origin_table(spark, folder),
                                 X.read_landed_files(spark, folder))


# Co-change.

def co_changed_file_pairs(spark: SparkSession, folder: str, min_commits: int = 5) -> DataFrame:
    return CP.co_changed_file_pairs(commits_table(spark, folder), min_commits)


def workspace_coupling(spark: SparkSession, folder: str) -> DataFrame:
    return CP.workspace_coupling(commits_table(spark, folder))


def workspace_coupling_components(spark: SparkSession, folder: str,
                                  min_commits: int = 50) -> DataFrame:
    return CP.workspace_coupling_components(commits_table(spark, folder), min_commits)


# Approximate reports.

def approx_committers_per_workspace_per_month(spark: SparkSession, folder: str,
                                              tz: str = "UTC") -> DataFrame:
    return AP.approx_committers_per_workspace_per_month(commits_table(spark, folder), tz)


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_authors(commits_table(spark, folder))


def approx_top_changed_files(spark: SparkSession, folder: str, phi: float = 0.001,
                             eps: float = 0.0001) -> DataFrame:
    return AP.approx_top_changed_files(commits_table(spark, folder), phi, eps)


def approx_commit_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_commit_size_quantiles(commits_table(spark, folder))


# Issues.

def issues_latest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the keyed table of current issues; return it read back."""
    return _kept(latest_issues_table(spark, folder), folder, "issues_latest", target)


def issue_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return I.issue_status_changes(IE.issues_with_origin(X.read_tracker_items(spark, folder)),
                                  X.read_landed_files(spark, folder))


def developer_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    return I.developer_issue_counts(latest_issues_table(spark, folder))


def developer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return I.developer_pairs(latest_issues_table(spark, folder))


def issue_types_and_status_all_projects(spark: SparkSession, folder: str) -> DataFrame:
    return I.issue_types_and_status_all_projects(issues_table(spark, folder))


def developer_pairing_teams(spark: SparkSession, folder: str) -> DataFrame:
    return I.developer_pairing_teams(issues_table(spark, folder))


# Commits linked to issues.

def commit_issue_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.commit_issue_links(commits_table(spark, folder), latest_issues_table(spark, folder))


def commits_naming_unknown_issues(spark: SparkSession, folder: str) -> DataFrame:
    return L.commits_naming_unknown_issues(commits_table(spark, folder),
                                           issues_table(spark, folder))


def issues_without_commits(spark: SparkSession, folder: str) -> DataFrame:
    return L.issues_without_commits(latest_issues_table(spark, folder),
                                    commits_table(spark, folder))


def bug_fix_share_per_file(spark: SparkSession, folder: str, type: str = "Defect") -> DataFrame:
    return L.bug_fix_share_per_file(commits_table(spark, folder),
                                    latest_issues_table(spark, folder), type)


def bug_fix_share_per_workspace(spark: SparkSession, folder: str,
                                type: str = "Defect") -> DataFrame:
    return L.bug_fix_share_per_workspace(commits_table(spark, folder),
                                         latest_issues_table(spark, folder), type)


def defects_per_project_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.defects_per_project_summary(latest_issues_table(spark, folder),
                                         commits_table(spark, folder))


# Publishing.

def publish_report(spark: SparkSession, folder: str,
                   report: str = "most_modified_files_in_bug_fixes",
                   output_root: str | None = None, fmt: str = "json",
                   parameters: Mapping[str, object] | None = None) -> DataFrame:
    """Publish one report; ``parameters`` are those of its function in plans.reports."""
    return P.publish_report(spark, folder, report, output_root, fmt, parameters=parameters)


def publish_all_reports(spark: SparkSession, folder: str, output_root: str | None = None,
                        fmt: str = "json", reports: Sequence[str] | None = None,
                        parameters: Mapping[str, Mapping[str, object]] | None = None) -> DataFrame:
    """Publish the named reports, or all; ``parameters`` holds those of each report."""
    return P.publish_all_reports(spark, folder, reports, output_root, fmt, parameters=parameters)


def custom_report(spark: SparkSession, folder: str, output_root: str | None = None,
                  fmt: str = "json") -> DataFrame:
    return P.custom_report(spark, folder, P.fixes_per_author, "fixes_per_author",
                           output_root, fmt)


# Learned from history.

def bug_fix_commit_classifier(spark: SparkSession, folder: str, type: str = "Defect") -> DataFrame:
    return ML.bug_fix_commit_classifier(commits_table(spark, folder),
                                        latest_issues_table(spark, folder), type)


def defect_prone_files_forecast(spark: SparkSession, folder: str,
                                type: str = "Defect") -> DataFrame:
    taken = X.read_landed_files(spark, folder).agg(F.max("landed_at"))
    return ML.defect_prone_files_forecast(commits_table(spark, folder),
                                          latest_issues_table(spark, folder), type, taken)


def rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    return RN.rename_chains(commits_table(spark, folder))


# Derived columns over whole tables, and the ingest steps under their own names.

def _valid_records(spark: SparkSession, folder: str) -> DataFrame:
    return (CL.parsed_commit_records(X.read_log_lines(spark, folder))
            .where(F.col("reason").isNull()))


def commit_story_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every commit subject split into project, story and message."""
    s = F.col("subject")
    return _valid_records(spark, folder).select(
        "log_file", "first_line_no", "subject", C.subject_project(s).alias("project"),
        C.subject_story(s).alias("story"), C.subject_message(s).alias("message"))


def commit_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every commit's author as written and as merged across case."""
    return _valid_records(spark, folder).select(
        "log_file", "first_line_no", "raw_author",
        C.commit_author("raw_author").alias("author"))


def commit_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every commit's epoch seconds and timestamp."""
    return _valid_records(spark, folder).select(
        "log_file", "first_line_no", "epoch", C.commit_time("epoch").alias("time"))


def commit_year_month(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Every commit's calendar year and month in ``tz``."""
    return commits_table(spark, folder).select(
        "hash", "time", C.year_in("time", tz).alias("year"), C.month_in("time", tz).alias("month"),
        C.month_name_in("time", tz).alias("month_name"))


def story_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every commit's story id, null without a key."""
    return commits_table(spark, folder).select(
        "hash", C.story_id("project", "story").alias("story_id"))


def file_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Every text-file change's path and top-level directory."""
    return R.changes(commits_table(spark, folder)).select(
        "path", C.workspace("path").alias("workspace"))


def file_is_of_type(spark: SparkSession, folder: str,
                    extensions: Sequence[str] = C.CODE_EXTENSIONS) -> DataFrame:
    """Every text-file change's path and whether it is a source-code file."""
    return R.changes(commits_table(spark, folder)).select(
        "path", C.is_of_type("path", extensions).alias("is_code"))


def invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bad input of both kinds: source, file, position and reason."""
    commits = CL.commit_record_quarantine(X.read_log_lines(spark, folder)).select(
        F.lit("commit_log").alias("source"), F.col("log_file").alias("file"),
        F.col("first_line_no").alias("position"), "reason")
    issues = IE.issue_item_quarantine(X.read_tracker_items(spark, folder)).select(
        F.lit("issue_export").alias("source"), F.col("export_file").alias("file"),
        F.col("item_no").alias("position"), "reason")
    return commits.unionByName(issues)


# Added analyses of the same history.

def issue_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return L.issue_lead_time(IE.issues_with_origin(X.read_tracker_items(spark, folder)),
                             X.read_landed_files(spark, folder), commits_table(spark, folder))


def linking_rate_per_author_month(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return L.linking_rate_per_author_month(commits_table(spark, folder),
                                           latest_issues_table(spark, folder), tz)


def review_latency(spark: SparkSession, folder: str) -> DataFrame:
    return L.review_latency(_issues_origin_table(spark, folder),
                            X.read_landed_files(spark, folder), commits_table(spark, folder))


def commit_message_quality(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return PE.commit_message_quality(commits_table(spark, folder), tz)


def defect_suspect_commits(spark: SparkSession, folder: str, type: str = "Defect") -> DataFrame:
    return L.defect_suspect_commits(_issues_origin_table(spark, folder),
                                    X.read_landed_files(spark, folder),
                                    commits_table(spark, folder), type)


def release_notes(spark: SparkSession, folder: str,
                  marker: str = "Bump-version-to-") -> DataFrame:
    return L.release_notes(_deduplicated_table(spark, folder, "files"),
                           latest_issues_table(spark, folder), marker)


def reworked_issues(spark: SparkSession, folder: str, status: str = "Fixed") -> DataFrame:
    return L.reworked_issues(_issues_origin_table(spark, folder),
                             X.read_landed_files(spark, folder),
                             _deduplicated_table(spark, folder, "files", "message"), status)


# People.

def truck_factor_per_workspace(spark: SparkSession, folder: str) -> DataFrame:
    return PE.truck_factor_per_workspace(commits_table(spark, folder))


def file_ownership_drift(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return PE.file_ownership_drift(commits_table(spark, folder), tz)


def effort_per_story(spark: SparkSession, folder: str, max_gap: int = 120,
                     first_commit: int = 120) -> DataFrame:
    """Working time per issue; both parameters in minutes."""
    return PE.effort_per_story(_deduplicated_table(spark, folder, "files", "message"), max_gap,
                               first_commit)


def contended_files(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    return PE.contended_files(_deduplicated_table(spark, folder), hours)


def author_identities(spark: SparkSession, folder: str,
                      shared_emails: Sequence[str] = PE.SHARED_EMAILS) -> DataFrame:
    """The person behind every author, by the contributor lists beside the export tables."""
    return PE.author_identities(commits_table(spark, folder),
                                spark.read.parquet(X.table_path(folder, "contributors")),
                                shared_emails)


# Tables for later use and for others.

def issue_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every state of every issue with its period; return the table read back."""
    rows = I.issue_history(_issues_origin_table(spark, folder), X.read_landed_files(spark, folder))
    return _kept(rows, folder, "issue_history", target)


def pseudonymised_export(spark: SparkSession, folder: str, secret: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Write commits and issues that name nobody; return the commits read back.

    ``target`` gets the tables ``commits`` and ``issues``. Without a ``secret``, one is
    made and kept in the shared folder, so that ids stay the same from run to run.
    """
    secret = secret if secret is not None else pseudonyms.kept_secret(spark)
    issues = pseudonyms.pseudonymised_issues(issues_table(spark, folder), secret)
    commits = pseudonyms.pseudonymised_commits(commits_table(spark, folder), secret)
    _kept(issues, folder, "pseudonymised_issues", target and f"{target.rstrip('/')}/issues")
    return _kept(commits, folder, "pseudonymised_commits",
                 target and f"{target.rstrip('/')}/commits")
