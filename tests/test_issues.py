"""Issue-side jobs against plain-Python versions over the raw export tables."""

import os

import pytest

import brute
from compare import bag_diff, spark_rows
from repolens import jobs
from repolens.sources import export_folder as X


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw(spark, folder):
    items = [tuple(r) for r in X.read_tracker_items(spark, folder).collect()]
    landed = {r["path"]: r["landed_at"] for r in X.read_landed_files(spark, folder).collect()}
    issues, bad = brute.issues_with_origin(items)
    return issues, bad, landed


def _same(got, want):
    only_spark, only_python = bag_diff(got, want)
    assert not only_spark and not only_python, (len(got), len(want), only_spark, only_python)


def _tuples(rows, cols):
    return [tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in rows]


def _norm(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


def test_ingest_issue_export(spark, folder, raw):
    issues, _, _ = raw
    cols = ["title", "project", "story", "type", "status", "devs"]
    _same(_norm(spark_rows(jobs.ingest_issue_export(spark, folder))), _tuples(issues, cols))


def test_issue_item_quarantine(spark, folder, raw):
    _, bad, _ = raw
    _same(spark_rows(jobs.issue_item_quarantine(spark, folder)), bad)


def test_issue_developers(spark, folder, raw):
    issues, _, _ = raw
    want = [(i["project"], i["story"], i["type"], i["status"], k + 1, d)
            for i in issues for k, d in enumerate(i["devs"] or [])]
    _same(spark_rows(jobs.issue_developers(spark, folder)), want)


def test_issues_latest(spark, folder, raw):
    issues, _, landed = raw
    cols = ["project", "story", "title", "type", "status", "devs", "export_file"]
    want = _tuples(brute.issues_latest(issues, landed), cols)
    _same(_norm(spark_rows(jobs.issues_latest(spark, folder))), want)


def test_issue_status_changes(spark, folder, raw):
    issues, _, landed = raw
    want = _norm(brute.issue_status_changes(issues, landed))
    _same(_norm(spark_rows(jobs.issue_status_changes(spark, folder))), want)


def test_developer_issue_counts(spark, folder, raw):
    issues, _, landed = raw
    want = brute.developer_issue_counts(brute.issues_latest(issues, landed))
    _same(spark_rows(jobs.developer_issue_counts(spark, folder)), want)


def test_developer_pairs(spark, folder, raw):
    issues, _, landed = raw
    want = brute.developer_pairs(brute.issues_latest(issues, landed))
    _same(spark_rows(jobs.developer_pairs(spark, folder)), want)


def test_developer_pairing_teams(spark, folder, raw):
    issues, _, _ = raw
    _same(spark_rows(jobs.developer_pairing_teams(spark, folder)), brute.pairing_teams(issues))


def test_issue_types_and_status_all_projects(spark, folder, raw):
    issues, _, _ = raw
    _same(spark_rows(jobs.issue_types_and_status_all_projects(spark, folder)),
          brute.types_and_status_rollup(issues))


def test_issue_reports(spark, folder, raw):
    issues, _, _ = raw
    import collections
    jpn = collections.Counter((i["type"], i["status"]) for i in issues if i["project"] == "JPN")
    _same(spark_rows(jobs.issue_types_and_status(spark, folder)),
          [(t, s, n) for (t, s), n in jpn.items()])
    rate = collections.Counter((i["project"], len(i["devs"] or []) >= 2)
                               for i in issues if i["status"] == "Fixed")
    _same(spark_rows(jobs.pairing_rate(spark, folder)), [(p, b, n) for (p, b), n in rate.items()])
    paired, solo = collections.Counter(), collections.Counter()
    for i in issues:
        devs = i["devs"] or []
        if i["project"] == "BLINK" and i["status"] == "Fixed" and len(devs) >= 2:
            paired.update(devs)
        if len(devs) == 1:
            solo[devs[0]] += 1
    want = [(u, paired[u], solo[u]) for u in paired if solo[u] > 0]
    _same(spark_rows(jobs.stories_paired(spark, folder)), want)
