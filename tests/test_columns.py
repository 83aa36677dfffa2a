"""Derived columns on edge-case values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolens.functions import columns as C


@pytest.mark.parametrize("subject,want", [
    ("JPN-12abc", ("JPN", 12, "abc")),
    ("JPN-1-JPN-2", ("JPN", 1, "-JPN-2")),
    ("Fix-JPN-12", (None, None, "Fix-JPN-12")),
    ("jpn-001-x", ("JPN", 1, "-x")),
    ("Merge-branch-JPN-2", (None, None, "Merge-branch-JPN-2")),
    ("bump-2-icons", ("BUMP", 2, "-icons")),
    ("  ops-7", ("OPS", 7, "")),
    ("build-20120101120000", ("BUILD", None, "")),
    ("", (None, None, "")),
])
def test_subject_key(spark, subject, want):
    df = spark.createDataFrame([(subject,)], "s string")
    got = df.select(C.subject_project("s"), C.subject_story("s"), C.subject_message("s")).first()
    assert tuple(got) == want


@pytest.mark.parametrize("path,want", [
    ("pacman/src/A.java", "pacman"), ('"shop/caf\\303\\251.html"', "shop"), ("/a/b", "a"),
    ("//a", ""), ("/a", None), ("README", None), ("a/{b => c}/x.js", "a"),
])
def test_workspace(spark, path, want):
    assert spark.createDataFrame([(path,)], "p string").select(C.workspace("p")).first()[0] == want


@pytest.mark.parametrize("path,want", [
    ("a.js", True), ("a.json", False), ("a.JS", False), ('"shop/x.html"', False),
    ("Main.JAVA", False), ("x.htm", True), ("css", False),
])
def test_is_of_type(spark, path, want):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(C.is_of_type("p")).first()[0] is want
    assert df.select(C.is_of_type("p", [])).first()[0] is False


def test_calendar_fields_follow_the_given_zone_not_the_session(spark):
    # 2012-02-01 00:00:00 UTC is still January in Sao Paulo.
    df = spark.createDataFrame([(1328054400,), (1328054399,)], "e long").select(
        C.commit_time("e").alias("t"))
    utc = [tuple(r) for r in df.select(C.year_in("t"), C.month_in("t"), C.month_name_in("t"))
           .collect()]
    assert utc == [(2012, 2, "Feb"), (2012, 1, "Jan")]
    local = [tuple(r) for r in df.select(C.month_in("t", "America/Sao_Paulo")).collect()]
    assert local == [(1,), (1,)]


def test_story_id_and_author(spark):
    df = spark.createDataFrame([("JPN", 12, "ÀNN Lee "), (None, None, "")],
                               "p string, s int, a string")
    got = [tuple(r) for r in df.select(C.story_id("p", "s"), C.commit_author("a")).collect()]
    assert got == [("JPN-12", "ànn lee "), (None, "")]


def test_local_time_is_wall_clock(spark):
    df = spark.createDataFrame([(0,)], "e long").select(C.commit_time("e").alias("t"))
    assert df.select(C.local_time("t")).first()[0] == dt.datetime(1970, 1, 1)
    assert df.select(F.hour(C.local_time("t", "Asia/Kolkata"))).first()[0] == 5
