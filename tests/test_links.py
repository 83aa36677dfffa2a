"""Commit-to-issue jobs against plain-Python joins of the parsed tables."""

import collections
import os

import pytest

import brute
from compare import bag_diff, spark_rows
from repolens import jobs
from repolens.functions import columns as C
from repolens.plans import links
from repolens.sources import export_folder as X
from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    commits = jobs.commits_table(spark, folder).select(
        "hash", "author", "time", "project", "story", "files",
        F.unix_micros("time").alias("t")).collect()
    items = [tuple(r) for r in X.read_tracker_items(spark, folder).collect()]
    landed = {r["path"]: r["landed_at"] for r in X.read_landed_files(spark, folder).collect()}
    issues, _ = brute.issues_with_origin(items)
    latest = {(i["project"], i["story"]): i for i in brute.issues_latest(issues, landed)}
    return commits, issues, latest


def _same(got, want):
    only_spark, only_python = bag_diff(got, want)
    assert not only_spark and not only_python, (len(got), len(want), only_spark, only_python)


def _ws(path):
    n = path.find("/", 1)
    return None if n < 0 else path[:n].replace("/", "").replace('"', "")


def test_commit_issue_links(spark, folder, tables):
    commits, _, latest = tables
    want = []
    for c in commits:
        if c["project"] is None:
            continue
        i = latest.get((c["project"], c["story"]))
        want.append((c["hash"], ("ts", c["t"]), f"{c['project']}-{c['story']}", i is not None,
                     i and i["type"], i and i["status"]))
    _same(spark_rows(jobs.commit_issue_links(spark, folder)), want)


def test_unknown_and_unnamed(spark, folder, tables):
    commits, issues, latest = tables
    known = {(i["project"], i["story"]) for i in issues}
    agg = {}
    for c in commits:
        k = (c["project"], c["story"])
        if c["project"] is None or k in known:
            continue
        n, lo, hi = agg.get(k, (0, c["t"], c["t"]))
        agg[k] = (n + 1, min(lo, c["t"]), max(hi, c["t"]))
    want = [(f"{p}-{s}", n, ("ts", lo), ("ts", hi)) for (p, s), (n, lo, hi) in agg.items()]
    _same(spark_rows(jobs.commits_naming_unknown_issues(spark, folder)), want)
    named = {(c["project"], c["story"]) for c in commits if c["project"] is not None}
    want = [(p, s, i["type"], i["status"]) for (p, s), i in latest.items() if (p, s) not in named]
    _same(spark_rows(jobs.issues_without_commits(spark, folder)), want)


def test_bug_fix_shares(spark, folder, tables):
    commits, _, latest = tables
    fix_keys = {k for k, i in latest.items() if i["type"] == "Defect"}
    per_file = collections.defaultdict(lambda: [0, 0])
    per_ws = collections.defaultdict(lambda: [0, 0])
    for c in commits:
        fix = (c["project"], c["story"]) in fix_keys
        for f in c["files"]:
            per_file[f["path"]][0] += 1
            per_file[f["path"]][1] += fix
        for w in {_ws(f["path"]) for f in c["files"]} - {None}:
            per_ws[w][0] += 1
            per_ws[w][1] += fix
    _same(spark_rows(jobs.bug_fix_share_per_file(spark, folder)),
          [(p, n, k, ("f", round(k / n, 9))) for p, (n, k) in per_file.items()])
    _same(spark_rows(jobs.bug_fix_share_per_workspace(spark, folder)),
          [(w, n, k, ("f", round(k / n, 9))) for w, (n, k) in per_ws.items()])


def test_defects_per_project_summary(spark, folder, tables):
    commits, _, latest = tables
    named = {(c["project"], c["story"]) for c in commits}
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (p, s), i in latest.items():
        d = i["type"] == "Defect"
        a = agg[p]
        a[0] += 1
        a[1] += d
        a[2] += d and i["status"] == "Fixed"
        a[3] += d and (p, s) in named
    _same(spark_rows(jobs.defects_per_project_summary(spark, folder)),
          [(p, *v) for p, v in agg.items()])


def test_cross_table_reports(spark, folder, tables):
    commits, issues, _ = tables
    defects = collections.Counter((i["story"]) for i in issues
                                  if i["project"] == "JPN" and i["type"] == "Defect"
                                  and i["status"] == "Fixed")
    named = collections.Counter(c["story"] for c in commits if c["project"] == "JPN")
    want = []
    for s, copies in defects.items():
        if named[s]:
            want.append((f"JPN-{s}", named[s]))
        else:
            want.extend([(f"JPN-{s}", 0)] * copies)
    _same(spark_rows(jobs.checkins_per_story(spark, folder)), want)
    bugs = collections.Counter(i["story"] for i in issues
                               if i["project"].upper() == "JPN" and i["type"] == "Defect")
    bugs[0] += 1
    files = collections.Counter()
    for c in commits:
        if c["project"] is not None and c["project"].upper() == "JPN":
            for f in c["files"]:
                files[f["path"]] += bugs[c["story"]]
    _same(spark_rows(jobs.most_modified_files_in_bug_fixes(spark, folder)),
          [(p, n) for p, n in files.items() if n > 0])


def test_story_ids_have_no_leading_zeros(spark):
    df = spark.createDataFrame([("JPN", 7), (None, None)], "project string, story int")
    assert [r[0] for r in df.select(C.story_id("project", "story")).collect()] == ["JPN-7", None]


def test_issue_lead_time(spark, folder, tables):
    import datetime as dt
    commits, _, latest = tables
    named = {}
    for c in commits:
        if c["project"] is None:
            continue
        k = (c["project"], c["story"])
        n, lo, hi = named.get(k, (0, c["t"], c["t"]))
        named[k] = (n + 1, min(lo, c["t"]), max(hi, c["t"]))
    want = []
    for k, i in latest.items():
        if k not in named:
            continue
        n, lo, hi = named[k]
        try:
            created = dt.datetime.strptime(i["created"] or "", "%a, %d %b %Y %H:%M:%S %z")
            cs = int(created.timestamp())
            c_ts = ("ts", cs * 1_000_000)
            h1 = ("f", round((lo // 1_000_000 - cs) / 3600.0, 9))
            h2 = ("f", round((hi // 1_000_000 - cs) / 3600.0, 9))
        except ValueError:
            c_ts, h1, h2 = None, None, None
        want.append((k[0], k[1], i["type"], i["status"], c_ts, n, ("ts", lo), ("ts", hi), h1, h2))
    _same(spark_rows(jobs.issue_lead_time(spark, folder)), want)


def test_linking_rate_per_author_month(spark, folder, tables):
    commits, _, latest = tables
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for c in spark.createDataFrame(
            [(c["author"], c["time"], c["project"], c["story"]) for c in commits],
            "author string, time timestamp, project string, story int").select(
            "author", F.year(jobs.C.local_time("time")).alias("y"),
            F.month(jobs.C.local_time("time")).alias("m"), "project", "story").collect():
        a = agg[(c["author"], c["y"], c["m"])]
        a[0] += 1
        a[1] += c["project"] is not None
        a[2] += (c["project"], c["story"]) in latest
    want = [(au, y, m, n, k, li, ("f", round(k / n, 9)), ("f", round(li / n, 9)))
            for (au, y, m), (n, k, li) in agg.items()]
    _same(spark_rows(jobs.linking_rate_per_author_month(spark, folder)), want)


def test_changes_without_an_issue_key_are_spread_over_tasks(spark):
    counts = spark.range(2000).selectExpr("concat('lib/', id) as path", "1 as n",
                                          "cast(null as string) as project",
                                          "cast(null as int) as story")
    latest = spark.createDataFrame([("JPN", 1, "Defect")],
                                   "project string, story int, type string")
    flagged = links.with_fixes(counts, latest, "Defect", "path")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = flagged.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in tasks) == 2000
    assert max(r["count"] for r in tasks) < 1000
