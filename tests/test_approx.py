"""Approximate jobs stay within their stated error bounds of the exact answers."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from repolens import jobs
from repolens.operators.heavy_hitters import frequent_items


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _within(est, exact, rel):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= rel * exact


def test_approx_committers(spark, folder):
    exact = {(r[0], r[1], r[2]): r[3] for r in jobs.committers_per_workspace_per_month(
        spark, folder).select("workspace", "year",
                              F.month(F.to_date(F.concat_ws("-", "year", "month", F.lit("1")),
                                                "yyyy-MMM-d")), "committers").collect()}
    est = {(r[0], r[1], r[2]): r[3] for r in
           jobs.approx_committers_per_workspace_per_month(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.10) for k in exact)
    good = sum(_within(est[k], exact[k], 0.05) for k in exact)
    assert good >= 0.99 * len(exact)


def test_approx_distinct_authors(spark, folder):
    rows = jobs.commits_table(spark, folder).select("project", "author").collect()
    by = collections.defaultdict(list)
    for p, a in rows:
        by[p or "-none-"].append(a)
        by["*"].append(a)
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_authors(spark, folder).collect()}
    assert set(got) == set(by)
    for p, authors in by.items():
        assert got[p][0] == len(authors)
        assert _within(got[p][1], len(set(authors)), 0.05)


def _check_heavy_hitters(got, counts, phi, eps):
    n = sum(counts.values())
    for item, f in counts.items():
        if f >= phi * n:
            assert item in got, (item, f)
    for item, est in got.items():
        f = counts.get(item, 0)
        assert f >= (phi - eps) * n
        assert f - eps * n <= est <= f


def test_approx_top_changed_files(spark, folder):
    paths = [r[0] for r in jobs.file_changes(spark, folder).select("path").collect()]
    counts = collections.Counter(paths)
    got = {r[0]: r[1] for r in jobs.approx_top_changed_files(spark, folder).collect()}
    _check_heavy_hitters(got, counts, 0.001, 0.0001)


def test_frequent_items_with_a_hot_key_and_small_summaries(spark):
    # A third of the rows share one key; the rest spread over many keys.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    counts = collections.Counter(r[0] for r in rows)
    for phi, eps in [(0.01, 0.005), (0.002, 0.001), (0.3, 0.05)]:
        got = {r[0]: r[1] for r in frequent_items(df, "item", phi, eps).collect()}
        _check_heavy_hitters(got, counts, phi, eps)


def test_approx_commit_size_quantiles(spark, folder):
    sizes = collections.defaultdict(list)
    for p, files in jobs.commits_table(spark, folder).select("project", "files").collect():
        sizes[p or "-none-"].append(sum(f["added"] + f["removed"] for f in files))
    got = {r[0]: r for r in jobs.approx_commit_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for p, s in sizes.items():
        s.sort()
        n = len(s)
        assert got[p]["commits"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in [(50, "p50"), (90, "p90"), (99, "p99")]:
            v = got[p][col]
            lo = sum(x < v for x in s) + 1
            hi = sum(x <= v for x in s)
            target = q * n / 100
            assert lo - tol <= target <= hi + tol, (p, q, v, lo, hi, target)
