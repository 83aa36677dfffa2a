"""Reports on empty tables and rare notations."""

from pyspark.sql import functions as F

from repolens.plans import activity as A
from repolens.plans import approx as AP
from repolens.plans import issues as I
from repolens.schema import COMMITS, ISSUES


def test_totals_of_tables_without_rows(spark):
    commits, issues = (spark.createDataFrame([], s) for s in (COMMITS, ISSUES))
    assert [tuple(r) for r in AP.approx_distinct_authors(commits).collect()] == [("*", 0, 0)]
    assert [tuple(r) for r in I.issue_types_and_status_all_projects(issues).collect()] == [
        (None, None, None, 0)]


def test_braces_of_a_rename_may_stand_anywhere(spark):
    paths = {"src/a{b => c}.js": ("src/ab.js", "src/ac.js"), "a/{ => x}/f": ("a/f", "a/x/f"),
             "{a => b}/f": ("a/f", "b/f"), "a => b": ("a", "b")}
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select("path", A.rename_old_path(F.col("path")), A.rename_new_path(F.col("path")))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == paths
