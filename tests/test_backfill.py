"""Reports of past dates, and changes between them, against reports computed anew."""

import collections
import datetime as dt

from compare import bag_diff, spark_rows
from helpers import item_xml, log_lines_df, tracker_items_df
from pyspark.sql import functions as F
from repolens import backfill, jobs, publish

NAMES = ["number_of_commits", "committers_per_workspace", "checkins_per_story", "stories_paired",
         "most_modified_files_in_bug_fixes"]


def _report(spark, folder, name, before):
    files = spark.read.parquet(f"{folder}/landed_files.parquet")
    if before:
        files = files.where(F.col("landed_at") < F.lit(before))
    commits = (jobs.commits_origin_table(spark, folder)
               .join(files.select(F.col("path").alias("log_file")), "log_file", "left_semi"))
    issues = (jobs.IE.issues_with_origin(jobs.X.read_tracker_items(spark, folder))
              .join(files.select(F.col("path").alias("export_file")), "export_file", "left_semi"))
    return publish.REPORTS[name](commits, issues)


def test_reports_of_past_dates(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    days = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2015, 2009, 2013, 2015)]
    rows = backfill.backfill_reports(spark, folder, days, NAMES, scratch).withColumn(
        "as_of", F.unix_seconds("as_of")).collect()
    assert len(rows) == 3 * len(NAMES)
    stored = {(r["as_of"], r["report"]): r["rows"] for r in rows}
    for day in set(days):
        for name in NAMES:
            want = _report(spark, folder, name, day)
            got = publish.read_back(spark, want.schema, publish.report_location(
                backfill.as_of_root(scratch, day), name), "json")
            want = spark_rows(want)
            assert bag_diff(spark_rows(got), want) == ([], []), (day, name)
            assert stored[int(day.timestamp()), name] == len(want)


def test_changes_lead_from_the_old_report_to_the_new(spark, data_dir, scratch):
    folder, cutoff = f"{data_dir}/odd", dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    rows = backfill.report_changes(spark, folder, cutoff, NAMES, scratch).collect()
    for r in rows:
        old, new = (_report(spark, folder, r["report"], d) for d in (cutoff, None))
        changed = publish.read_back(spark, new.withColumn("change", F.lit("")).schema,
                                    publish.report_location(scratch, r["report"]), "json")
        added, removed = (collections.Counter(spark_rows(
            changed.where(F.col("change") == c).drop("change"))) for c in backfill.CHANGED)
        before, after = (collections.Counter(spark_rows(x)) for x in (old, new))
        assert added == after - before and removed == before - after
        assert tuple(r)[1:] == tuple(x.total() for x in (before, after, added, removed))
    assert any(r["added"] for r in rows) and any(r["removed"] for r in rows)


def test_summaries_are_not_shuffled_for_every_date(spark, scratch):
    commit = "=====\n{};ana;1300000000;JPN-1-x\n1\t2\tshop/a.java\n"
    logs = {"old.commit": commit.format("a1"), "new.commit": commit.format("b2") * 2}
    log_lines_df(spark, logs).write.parquet(f"{scratch}/log_lines.parquet")
    tracker_items_df(spark, [("a.jira", item_xml("JPN-1"))]).write.parquet(
        f"{scratch}/tracker_items.parquet")
    days = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2011, 2012, 2014)]
    spark.createDataFrame([("old.commit", days[0]), ("new.commit", days[1]), ("a.jira", days[0])],
                          "path string, landed_at timestamp").write.parquet(
        f"{scratch}/landed_files.parquet")
    reports = backfill._States(spark, scratch, days).reports("checkins_per_author", {})
    assert [[tuple(r) for r in x.collect()] for x in reports] == [[], [("ana", 1)], [("ana", 3)]]
    for report in reports:
        assert "hashpartitioning" not in report._jdf.queryExecution().executedPlan().toString()


def test_reports_made_from_one_summary_share_its_counts(spark, scratch):
    lines = "=====\na1;ana;1300000000;JPN-1-x\n1\t2\tshop/a.java\n3\t4\tb.java\n"
    log_lines_df(spark, {"a.commit": lines}).write.parquet(f"{scratch}/log_lines.parquet")
    tracker_items_df(spark, [("a.jira", item_xml("JPN-1"))]).write.parquet(
        f"{scratch}/tracker_items.parquet")
    day = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("a.commit", day), ("a.jira", day)],
                          "path string, landed_at timestamp").write.parquet(
        f"{scratch}/landed_files.parquet")
    states = backfill._States(spark, scratch, [day, None])
    (_, all_projects), (_, each) = (states.reports(name, {}) for name in (
        "commits_per_workspace", "commits_per_workspace_per_project"))
    assert [tuple(r) for r in all_projects.collect()] == [("-unknown-", 1), ("shop", 1)]
    assert [tuple(r) for r in each.collect()] == [("shop", "JPN", 1)]
    assert set(all_projects.inputFiles()) == set(each.inputFiles())
