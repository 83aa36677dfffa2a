"""Graph components, pair expansion and record rebuilding on small built inputs."""

import os
import random

import pytest
from pyspark.sql import functions as F

import brute
from compare import bag_diff, spark_rows
from helpers import log_lines_df
from repolens import jobs
from repolens.operators import graph
from repolens.operators.pairs import unordered_pairs
from repolens.plans import coupling
from repolens.sources import commit_log as CL
from repolens.sources import export_folder as X


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    n = 300
    names = [f"n{i:04d}" for i in range(n)]
    # A path whose smallest node sits in the middle, a second small cycle, and loners.
    order = names[150:] + names[:150]
    edges = [(order[i], order[i + 1]) for i in range(n - 1)] + [("x1", "x2"), ("x2", "x3"),
                                                                  ("x3", "x1"), ("y", "y")]
    nodes = names + ["x1", "x2", "x3", "y", "z"]
    got = graph.connected_components(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    want = brute.components(nodes, [e for e in edges if e[0] != e[1]])
    only_spark, only_python = bag_diff(spark_rows(got), want)
    assert not only_spark and not only_python


@pytest.mark.parametrize("seed", range(4))
def test_components_of_random_graphs(spark, seed):
    # Sparse random graphs have leaves with several centres, chains and cycles.
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    got = spark_rows(graph.connected_components(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")))
    want = brute.components(nodes, [e for e in edges if e[0] != e[1]])
    assert bag_diff(got, want) == ([], [])
    assert len(got) == len(nodes)


def test_leaf_between_two_centres_joins_them(spark):
    edges = spark.createDataFrame([("a", "c"), ("b", "c")], "src string, dst string")
    got = {tuple(r) for r in graph.component_labels(edges).collect()}
    assert got == {("a", "a"), ("b", "a"), ("c", "a")}


def test_unordered_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a"],), ([],)], "s array<string>")
    got = [[(p["a"], p["b"]) for p in r[0]] for r in df.select(unordered_pairs("s")).collect()]
    assert got[0] == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]
    assert got[1] == [] and got[2] == []


@pytest.fixture(scope="module")
def small_folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_co_change_blocks_give_the_same_pairs(spark, small_folder):
    commits = jobs.commits_table(spark, small_folder).cache()
    whole = spark_rows(coupling.co_changed_file_pairs(commits, min_commits=2, block=10_000))
    split = spark_rows(coupling.co_changed_file_pairs(commits, min_commits=2, block=3))
    assert whole and sorted(whole) == sorted(split)


def test_co_change_shuffles_paths_rather_than_pairs(spark):
    files = [(f"lib/{i}", 1, 0) for i in range(400)]
    commits = spark.createDataFrame(
        [(files,)] * 2, "files array<struct<path:string,added:int,removed:int>>")
    pairs = coupling.co_changed_file_pairs(commits, min_commits=2, block=20_000)
    assert pairs.where("file_a < file_b and commits = 2").count() == 400 * 399 // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # Below the expansion into pairs lies the last shuffle before they are counted.
    counted = plan.index("HashAggregate(keys=[g#")
    assert "Exchange" not in plan[counted:plan.rindex("Generate explode(x#")]


def test_workspace_coupling_components(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pairs = jobs.workspace_coupling(spark, folder).collect()
    nodes = {r[0] for r in jobs.enriched_file_changes(spark, folder)
             .where(F.col("workspace").isNotNull()).select("workspace").distinct().collect()}
    for min_commits in (50, 400):
        edges = [(a, b) for a, b, n in pairs if n >= min_commits]
        want = brute.components(sorted(nodes), edges)
        got = spark_rows(jobs.CP.workspace_coupling_components(
            jobs.commits_table(spark, folder), min_commits))
        only_spark, only_python = bag_diff(got, want)
        assert not only_spark and not only_python


def test_tiny_buckets_rebuild_the_same_records(spark, small_folder):
    # Buckets of three positions force records to span many buckets.
    lines = X.read_log_lines(spark, small_folder)
    base = spark_rows(CL.parsed_commit_records(lines))
    tiny = spark_rows(CL.parsed_commit_records(lines, bucket_lines=3))
    assert base and bag_diff(base, tiny) == ([], [])
    bad = spark_rows(CL.quarantine_from_tagged(CL.tagged_lines(lines)))
    bad_tiny = spark_rows(CL.quarantine_from_tagged(CL.tagged_lines(lines, bucket_lines=3)))
    assert bad and bag_diff(bad, bad_tiny) == ([], [])


def test_sparse_line_numbers_and_crlf(spark):
    # A made-up log with junk before the first separator and an empty record.
    text = "warning: text before the first separator\n=====\n=====\nh1;Ann;5;JPN-1-x\n1\t2\ta/b.js\n"
    text += "\n=====\nh2;Bob;6;tidy\n-\t-\tbin.png\n3 4  c d.rb\n"
    lines = log_lines_df(spark, {"x.commit": text, "y.txt": text}, crlf={"x.commit"}, step=7)
    got = {r["first_line_no"]: r for r in CL.parsed_commit_records(lines, with_text=True).collect()}
    assert sorted(got) == [7, 28, 56]
    assert got[7]["reason"] == "text_before_separator"
    assert got[28]["reason"] is None and got[28]["files"][0]["path"] == "a/b.js"
    assert got[56]["binary_dropped"] == 1 and got[56]["files"][0]["path"] == "c d.rb"
    assert got[56]["files"][0]["added"] == 3


def test_strict_ingest_fails_on_a_bad_record(spark):
    # A deliberately broken record, made up for the test.
    lines = log_lines_df(spark, {"x.commit": "=====\nNOT A HEADER\n"})
    with pytest.raises(Exception, match="invalid commit record"):
        CL.ingest_commit_log(lines, strict=True).count()
    assert CL.ingest_commit_log(lines).count() == 0


def test_quarantine_reasons(spark):
    # Deliberately broken records, made up for the test.
    text = ("=====\nA1;Jo;5;x\n"                        # upper-case hash
            "=====\na2;Jo;5;x\n1 - a.js\n"               # '-' as removed only
            "=====\na3;Jo;5;x\n   \n"                    # a line of spaces
            "=====\na4;Jo;5;build-20120101120000\n"      # story over 32 bits
            "=====\na5;Jo;5;x\n99999999999 1 a.js\n"     # count over 32 bits
            "=====\na6;Lee; Jo;5;\n")                    # valid: author holds '; '
    lines = log_lines_df(spark, {"q.commit": text})
    got = {r["first_line_no"]: r["reason"] for r in CL.commit_record_quarantine(lines).collect()}
    assert [got[k] for k in sorted(got)] == ["bad_header", "bad_numstat", "bad_numstat",
                                             "number_out_of_range", "number_out_of_range"]
    c = CL.ingest_commit_log(lines).collect()
    assert [(r["author"], r["message"], r["project"]) for r in c] == [("lee; jo", "", None)]
