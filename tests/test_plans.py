"""Physical plans: no cross products, no row-at-a-time Python, filters reach the scan."""

import os

import pytest

from repolens import jobs
from repolens.plans import learning
from repolens.sources import commit_log as CL
from repolens.sources import export_folder as X

BATCH_JOBS = [
    "ingest_commit_log", "ingest_issue_export", "commit_record_quarantine",
    "issue_item_quarantine", "export_files_read", "unread_export_files", "file_changes",
    "issue_developers", "enriched_file_changes", "ingest_file_summary", "number_of_commits",
    "checkins_per_author", "modifications_per_author", "checkins_per_project",
    "commits_per_workspace", "commits_per_workspace_per_project", "committers_per_workspace",
    "committers_per_workspace_per_month", "most_changed_code_files",
    "times_author_modified_file", "stories_touching_files", "issue_types_and_status",
    "pairing_rate", "stories_paired", "checkins_per_story", "most_modified_files_in_bug_fixes",
    "author_activity_per_month", "author_tenure", "churn_per_workspace_per_month", "file_churn",
    "file_top_author", "top_changed_files_per_workspace", "commits_per_weekday_hour",
    "file_renames", "commit_size_percentiles", "story_commit_span", "commit_hash_conflicts",
    "commits_deduplicated", "late_landed_files", "co_changed_file_pairs", "workspace_coupling",
    "approx_committers_per_workspace_per_month", "approx_distinct_authors",
    "approx_commit_size_quantiles", "issues_latest", "issue_status_changes",
    "developer_issue_counts", "developer_pairs", "issue_types_and_status_all_projects",
    "commit_issue_links", "commits_naming_unknown_issues", "issues_without_commits",
    "bug_fix_share_per_file", "bug_fix_share_per_workspace", "defects_per_project_summary",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cross_product_or_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_file_selection_is_pushed_into_the_scan(spark, folder):
    plan = _plan(jobs.number_of_commits(spark, folder))
    assert "PushedFilters: [IsNotNull(log_file), Not(StringContains(log_file,/))" in plan
    assert "StringEndsWith(log_file,.commit)" in plan


def test_issue_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.export_files_read(spark, folder))
    assert "ReadSchema: struct<path:string,landed_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["defect_suspect_commits", "effort_per_story"])
def test_logs_are_parsed_once_before_the_search_for_earlier_commits(spark, folder, name):
    assert "log_lines" not in _plan(getattr(jobs, name)(spark, folder))


def test_lines_are_not_shuffled_again_to_fold_records(spark, folder):
    plan = _plan(CL.parsed_commit_records(X.read_log_lines(spark, folder), with_text=True))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("rec_start" in line for line in dealt)


def test_quarters_without_changes_are_not_shuffled(spark, folder):
    history = learning.file_period_history(jobs.commits_table(spark, folder),
                                           jobs.latest_issues_table(spark, folder))
    plan = _plan(history)
    assert "Exchange" not in plan[:plan.index("Generate explode(sequence(")]


def test_top_k_is_cut_before_the_shuffle(spark, folder):
    plan = _plan(jobs.top_changed_files_per_workspace(spark, folder))
    assert "WindowGroupLimit" in plan


def test_heavy_hitters_read_their_checkpointed_summaries(spark, folder):
    # The summaries are built once (in Arrow batches) and checkpointed, so the
    # final plan scans the checkpoint instead of parsing the logs again.
    plan = _plan(jobs.approx_top_changed_files(spark, folder))
    assert "Scan parquet" not in plan and "BatchEvalPython" not in plan
