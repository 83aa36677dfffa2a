"""Publishing reports to any Spark data source, one location per report.

Each report is written by the executors with the ``overwrite`` save mode, so
a new run replaces everything an earlier run left, even when the new result
is empty. Next to the outputs, a one-row status table per report records
whether its output is complete: it is set to incomplete before the write and
to complete, with the row count, after it. A stopped run can therefore be
resumed, recomputing only the reports whose output is not known complete.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .plans import reports as R
from .session import state_path
from .sources import commit_log as CL
from .sources import export_folder as X
from .sources import issue_export as IE

Report = Callable[..., DataFrame]
Parameters = Mapping[str, Mapping[str, object]]

# The built-in reports, each a function of (commits, issues) and its own parameters.
REPORTS: dict[str, Report] = {
    "number_of_commits": lambda c, i, **p: R.number_of_commits(c, **p),
    "checkins_per_author": lambda c, i, **p: R.checkins_per_author(c, **p),
    "modifications_per_author": lambda c, i, **p: R.modifications_per_author(c, **p),
    "checkins_per_project": lambda c, i, **p: R.checkins_per_project(c, **p),
    "commits_per_workspace": lambda c, i, **p: R.commits_per_workspace(c, **p),
    "commits_per_workspace_per_project": lambda c, i, **p: R.commits_per_workspace_per_project(c, **p),
    "committers_per_workspace": lambda c, i, **p: R.committers_per_workspace(c, **p),
    "committers_per_workspace_per_month": lambda c, i, **p: R.committers_per_workspace_per_month(c, **p),
    "most_changed_code_files": lambda c, i, **p: R.most_changed_code_files(c, **p),
    "times_author_modified_file": lambda c, i, **p: R.times_author_modified_file(c, **p),
    "stories_touching_files": lambda c, i, **p: R.stories_touching_files(c, **p),
    "issue_types_and_status": lambda c, i, **p: R.issue_types_and_status(i, **p),
    "pairing_rate": lambda c, i, **p: R.pairing_rate(i, **p),
    "stories_paired": lambda c, i, **p: R.stories_paired(i, **p),
    "checkins_per_story": lambda c, i, **p: R.checkins_per_story(c, i, **p),
    "most_modified_files_in_bug_fixes": lambda c, i, **p: R.most_modified_files_in_bug_fixes(c, i, **p),
}

STATUS = "_status"
STATUS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("made_from", T.StringType()),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def default_root(spark: SparkSession, fmt: str = "json") -> str:
    """Publishing root under the cluster's shared folder."""
    return state_path(spark, "published", fmt)


def report_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _status_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{STATUS}/{name}"


def made_from(folder: str, parameters: Mapping[str, object] | None) -> str:
    """What a report was computed from, for its status: the inputs and its parameters."""
    return json.dumps([folder, dict(parameters or {})], sort_keys=True, default=list)


def set_status(spark: SparkSession, root: str, name: str, rows: int, complete: bool,
               source: str = "") -> None:
    (spark.createDataFrame([(name, rows, complete, source)], STATUS_SCHEMA)
     .coalesce(1).write.mode("overwrite").json(_status_location(root, name)))


def read_back(spark: SparkSession, df_schema: T.StructType, location: str, fmt: str,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """A published output, read with the report's own schema."""
    return spark.read.schema(df_schema).format(fmt).options(**(options or {})).load(location)


def publish(df: DataFrame, root: str, name: str, fmt: str = "json",
            options: Mapping[str, str] | None = None, source: str = "") -> int:
    """Replace the output of report ``name`` under ``root``; return its row count.

    Rows are counted as they are written, so that the output isn't read again.
    """
    spark = df.sparkSession
    set_status(spark, root, name, 0, False, source)
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).write.format(fmt)
     .options(**(options or {})).mode("overwrite").save(report_location(root, name)))
    rows = written.get["rows"]
    set_status(spark, root, name, rows, True, source)
    return rows


def completed(spark: SparkSession, root: str) -> dict[tuple[str, str], int]:
    """Row counts of complete outputs, by report and what it was made from."""
    try:
        st = spark.read.schema(STATUS_SCHEMA).json(f"{root.rstrip('/')}/{STATUS}/*")
        return {(r["report"], r["made_from"]): r["rows"] for r in st.where(F.col("complete")).collect()}
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return {}
        raise


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both inputs parsed once and checkpointed to the shared folder."""
    state_path(spark)
    commits = CL.ingest_commit_log(X.read_log_lines(spark, folder)).checkpoint()
    issues = IE.ingest_issue_export(X.read_tracker_items(spark, folder)).checkpoint()
    return commits, issues


def _names(reports: Iterable[str] | None, catalog: Mapping[str, Report]) -> list[str]:
    names = list(reports) if reports is not None else list(catalog)
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    return names


def publish_report(spark: SparkSession, folder: str,
                   report: str = "most_modified_files_in_bug_fixes",
                   output_root: str | None = None, fmt: str = "json",
                   options: Mapping[str, str] | None = None,
                   parameters: Mapping[str, object] | None = None) -> DataFrame:
    """Compute one named report and replace its published output."""
    fn = REPORTS[report]
    root = output_root or default_root(spark, fmt)
    commits = CL.ingest_commit_log(X.read_log_lines(spark, folder))
    issues = IE.ingest_issue_export(X.read_tracker_items(spark, folder))
    rows = publish(fn(commits, issues, **(parameters or {})), root, report, fmt, options,
                   made_from(folder, parameters))
    return spark.createDataFrame([(report, rows)], RESULT_SCHEMA)


def publish_all_reports(spark: SparkSession, folder: str, reports: Iterable[str] | None = None,
                        output_root: str | None = None, fmt: str = "json",
                        options: Mapping[str, str] | None = None,
                        parameters: Parameters | None = None) -> DataFrame:
    """Parse both inputs once, then compute and publish every requested report."""
    names = _names(reports, REPORTS)
    root = output_root or default_root(spark, fmt)
    commits, issues = _inputs(spark, folder)
    own = {n: (parameters or {}).get(n, {}) for n in names}
    out = [(n, publish(REPORTS[n](commits, issues, **own[n]), root, n, fmt, options,
                       made_from(folder, own[n]))) for n in names]
    return spark.createDataFrame(out, RESULT_SCHEMA)


def resume_report_batch(spark: SparkSession, folder: str, reports: Iterable[str] | None = None,
                        output_root: str | None = None, fmt: str = "json",
                        options: Mapping[str, str] | None = None,
                        parameters: Parameters | None = None) -> DataFrame:
    """Finish a stopped publish run: publish only reports not recorded complete.

    An output made from another folder or with other parameters is not complete.
    """
    names = _names(reports, REPORTS)
    root = output_root or default_root(spark, fmt)
    own = {n: (parameters or {}).get(n, {}) for n in names}
    stored = completed(spark, root)
    done = {n: stored[n, made_from(folder, own[n])] for n in names
            if (n, made_from(folder, own[n])) in stored}
    todo = [n for n in names if n not in done]
    fresh: dict[str, int] = {}
    if todo:
        commits, issues = _inputs(spark, folder)
        fresh = {n: publish(REPORTS[n](commits, issues, **own[n]), root, n, fmt, options,
                            made_from(folder, own[n])) for n in todo}
    schema = T.StructType(RESULT_SCHEMA.fields + [T.StructField("recomputed", T.BooleanType())])
    rows = [(n, fresh[n], True) if n in fresh else (n, done[n], False) for n in names]
    return spark.createDataFrame(rows, schema)


def custom_report(spark: SparkSession, folder: str, analysis: Report, name: str,
                  output_root: str | None = None, fmt: str = "json",
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Publish a user's own analysis of (commits, issues) like a built-in report.

    Returns the published rows as read back from the output.
    """
    root = output_root or default_root(spark, fmt)
    commits = CL.ingest_commit_log(X.read_log_lines(spark, folder))
    issues = IE.ingest_issue_export(X.read_tracker_items(spark, folder))
    df = analysis(commits, issues)
    publish(df, root, name, fmt, options)
    return read_back(spark, df.schema, report_location(root, name), fmt, options)


def fixes_per_author(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """An example of a user's analysis: per author, commits naming a fixed defect.

    Issues are reduced to their distinct fixed-defect keys before the join.
    """
    fixed = (issues.where((F.col("type") == "Defect") & (F.col("status") == "Fixed"))
             .select("project", "story").distinct())
    return (commits.join(fixed, ["project", "story"], "inner")
            .groupBy("author").agg(F.count(F.lit(1)).alias("fix_commits")))
