"""Publishing: outputs replace earlier ones, read back exactly, and resume by status."""

import os

import pytest
from pyspark.sql import functions as F

from compare import bag_diff, spark_rows
from helpers import item_xml, tracker_items_df
from repolens import jobs
from repolens import publish as P
from repolens.plans import reports as R
from repolens.sources import issue_export as IE


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_publish_replaces_even_with_an_empty_result(spark, scratch, fmt):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "file string, checkins bigint")
    assert P.publish(first, scratch, "r", fmt) == 2
    empty = first.where(F.lit(False))
    assert P.publish(empty, scratch, "r", fmt) == 0
    back = P.read_back(spark, first.schema, P.report_location(scratch, "r"), fmt)
    assert back.count() == 0
    assert P.completed(spark, scratch) == {("r", ""): 0}


def test_published_report_reads_back_exactly(spark, folder, scratch):
    out = jobs.publish_report(spark, folder, "times_author_modified_file", scratch).collect()
    want = R.times_author_modified_file(jobs.commits_table(spark, folder))
    back = P.read_back(spark, want.schema, P.report_location(scratch, "times_author_modified_file"),
                       "json")
    # File sources read every column as nullable; names and types must match.
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType)
                                                           for f in want.schema]
    assert out[0]["rows"] == back.count()
    assert bag_diff(spark_rows(back), spark_rows(want)) == ([], [])
    again = jobs.publish_report(spark, folder, "times_author_modified_file", scratch).collect()
    assert again == out


def test_resume_skips_complete_and_redoes_incomplete(spark, folder, scratch):
    P.publish_all_reports(spark, folder, reports=["number_of_commits", "pairing_rate"],
                          output_root=scratch)
    # A run stopped while writing leaves its report marked incomplete.
    P.set_status(spark, scratch, "pairing_rate", 0, False)
    out = {r["report"]: r for r in P.resume_report_batch(
        spark, folder, reports=["number_of_commits", "pairing_rate", "stories_paired"],
        output_root=scratch).collect()}
    assert not out["number_of_commits"]["recomputed"]
    assert out["pairing_rate"]["recomputed"] and out["stories_paired"]["recomputed"]
    assert out["pairing_rate"]["rows"] == R.pairing_rate(jobs.issues_table(spark, folder)).count()


def test_custom_report_publishes_a_users_analysis(spark, folder, scratch):
    back = jobs.custom_report(spark, folder, output_root=scratch)
    want = P.fixes_per_author(jobs.commits_table(spark, folder), jobs.issues_table(spark, folder))
    assert bag_diff(spark_rows(back), spark_rows(want)) == ([], [])


def test_strict_issue_ingest_fails_on_a_bad_item(spark):
    # A made-up export: one good item and one truncated item.
    items = tracker_items_df(spark, [("a.jira", item_xml("JPN-1")), ("a.jira", "<item><key>JP")])
    with pytest.raises(Exception, match="invalid issue item"):
        IE.ingest_issue_export(items, strict=True).count()
    assert IE.ingest_issue_export(items).count() == 1
    assert [r["reason"] for r in IE.issue_item_quarantine(items).collect()] == ["malformed_xml"]


def test_rows_are_counted_without_reading_the_output(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "read_back", None)
    rows = spark.createDataFrame([("a\nb", 1), (None, None), ("c", 2), ("c", 2)],
                                 "file string, checkins bigint")
    assert P.publish(rows.orderBy("file"), scratch, "r") == 4
    assert P.completed(spark, scratch) == {("r", ""): 4}
