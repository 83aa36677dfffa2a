"""Learned jobs: held-out accuracy on built commits, features against brute force."""

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from repolens import jobs
from repolens.sources import export_folder as X
from repolens.plans import learning as ML
from repolens.plans import renames as RN
from repolens.schema import COMMITS

ISSUES = "project string, story int, title string, type string, status string, " \
         "devs array<string>, export_file string"


def _commit(i, project, story, message, paths, day=0):
    t = dt.datetime(2015, 1, 1) + dt.timedelta(days=day, seconds=i)
    return (f"h{i}", "dev", t, project, story, message, [(p, 1, 1) for p in paths])


def test_classifier_learns_fix_words_and_scores_unlinked_commits(spark):
    # Made-up history: defect commits talk about crashes, story commits about features.
    rows, issues = [], []
    for i in range(400):
        defect = i % 2 == 0
        msg = "-fix-crash-null-pointer" if defect else "-add-feature-new-page"
        rows.append(_commit(i, "JPN", i, msg, ["core/a.java" if defect else "web/b.js"]))
        issues.append(("JPN", i, "t", "Defect" if defect else "Story", "Fixed", None, "a.jira"))
    # Unlinked commits with a known intent, plus odd rows: empty subject, no files.
    tests = [(1000 + i, i % 2 == 0) for i in range(60)]
    for i, defect in tests:
        msg = "fix-crash-in-parser" if defect else "add-feature-search-page"
        rows.append(_commit(i, None, None, msg, ["core/c.java" if defect else "web/d.js"]))
    rows.append(_commit(2000, None, None, "", []))
    rows.append(_commit(2001, "OPS", 9, "-x", []))
    commits = spark.createDataFrame(rows, COMMITS)
    latest = spark.createDataFrame(issues, ISSUES)
    got = {r["hash"]: r for r in ML.bug_fix_commit_classifier(commits, latest).collect()}
    assert set(got) == {f"h{i}" for i, _ in tests} | {"h2000", "h2001"}
    right = sum(got[f"h{i}"]["is_fix"] == defect for i, defect in tests)
    assert right / len(tests) >= 0.95
    assert all(0.0 <= r["fix_probability"] <= 1.0 for r in got.values())


def test_classifier_scores_every_unlinked_commit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    links = jobs.commit_issue_links(spark, folder)
    linked = links.where("linked").count()
    total = jobs.number_of_commits(spark, folder).first()[0]
    scored = jobs.bug_fix_commit_classifier(spark, folder)
    assert scored.count() == total - linked
    assert scored.where((F.col("fix_probability") < 0) | (F.col("fix_probability") > 1)).count() == 0


def test_forecast_history_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    commits = jobs.commits_table(spark, folder)
    latest = jobs.latest_issues_table(spark, folder)
    fix_keys = {(r[0], r[1]) for r in latest.where("type = 'Defect'").select("project", "story")
                .collect()}
    per = collections.defaultdict(lambda: [0, 0])
    for r in commits.select("project", "story", "time", "files").collect():
        t = r["time"]
        q = t.year * 4 + (t.month - 1) // 3
        for f in r["files"]:
            per[(f["path"], q)][0] += 1
            per[(f["path"], q)][1] += (r["project"], r["story"]) in fix_keys
    hist = {(r["file"], r["period"]): r for r in
            ML.file_period_history(commits, latest).collect()}
    assert set(per) <= set(hist)
    assert all(r["changes"] == 0 for k, r in hist.items() if k not in per)
    for k, (n, fixes) in per.items():
        assert (hist[k]["changes"], hist[k]["fix_changes"]) == (n, fixes)
        nxt = per.get((k[0], k[1] + 1))
        assert hist[k]["label"] == (1.0 if nxt and nxt[1] > 0 else 0.0)
    taken = X.read_landed_files(spark, folder).agg(F.max("landed_at")).first()[0]
    files = {f["path"] for r in commits.select("time", "files").collect() if r["time"] <= taken
             for f in r["files"]}
    out = jobs.defect_prone_files_forecast(spark, folder).select("file", "period").collect()
    assert len(out) == len(files) and len({r["period"] for r in out}) == 1
    assert out[0]["period"] <= taken.year * 4 + (taken.month - 1) // 3


def test_rename_chains_follow_time(spark):
    t = dt.datetime(2015, 1, 1)
    rows = [
        ("h1", "a", t, None, None, "", [("src/{old => mid}/x.java", 1, 0)]),
        ("h2", "a", t + dt.timedelta(days=1), None, None, "", [("src/mid/x.java => src/new/x.java", 0, 0)]),
        ("h3", "a", t + dt.timedelta(days=2), None, None, "", [("lib/p.rb => lib/q.rb", 0, 0)]),
        # An older rename out of q does not move a path that reached q later.
        ("h4", "a", t - dt.timedelta(days=5), None, None, "", [("lib/q.rb => lib/r.rb", 0, 0)]),
    ]
    got = {r["path"]: (r["current_path"], r["hops"]) for r in
           RN.rename_chains(spark.createDataFrame(rows, COMMITS)).collect()}
    assert got["src/old/x.java"] == ("src/new/x.java", 2)
    assert got["src/mid/x.java"] == ("src/new/x.java", 1)
    assert got["lib/p.rb"] == ("lib/q.rb", 1)
    assert got["lib/q.rb"] == ("lib/r.rb", 1)


def _rename_rows(renames):
    t = dt.datetime(2015, 1, 1)
    return [(f"h{i}", "a", t + dt.timedelta(minutes=i), None, None, "", [(path, 0, 0)])
            for i, path in enumerate(renames)]


def test_rename_chain_follows_the_first_rename_after_arrival(spark):
    rows = _rename_rows(["x => a", "a => b", "a => c"])
    got = {r["path"]: (r["current_path"], r["hops"]) for r in
           RN.rename_chains(spark.createDataFrame(rows, COMMITS)).collect()}
    assert got == {"x": ("b", 2), "a": ("c", 1)}


def test_long_rename_chain(spark):
    rows = _rename_rows([f"f{i} => f{i + 1}" for i in range(2000)])
    got = {r["path"]: (r["current_path"], r["hops"]) for r in
           RN.rename_chains(spark.createDataFrame(rows, COMMITS)).collect()}
    assert len(got) == 2000 and got["f0"] == ("f2000", 2000) and got["f1999"] == ("f2000", 1)


def test_rename_notation_ends_at_slashes(spark):
    from repolens.plans.activity import file_renames
    rows = _rename_rows(["src/{{name}}/{a => b}/x.py", "{old => new}/y", "d/{ => e}/z"])
    got = {(r["old_path"], r["new_path"]) for r in
           file_renames(spark.createDataFrame(rows, COMMITS)).collect()}
    assert got == {("src/{{name}}/a/x.py", "src/{{name}}/b/x.py"), ("old/y", "new/y"),
                   ("d/z", "d/e/z")}
