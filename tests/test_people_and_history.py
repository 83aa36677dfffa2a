"""Histories, suspects, releases, identities and pseudonyms against plain Python."""

import collections
import datetime as dt
import hashlib
import hmac
import random
from email.utils import parsedate_to_datetime

import pytest

from brute import issues_latest, issues_with_origin
from compare import bag_diff, spark_rows
from helpers import GOLDEN_ISSUES, golden_items, golden_lines, landed_df
from pyspark.sql import functions as F
from repolens import jobs, pseudonyms
from repolens.operators.asof import last_before
from repolens.plans import links as L
from repolens.plans import reports as R
from repolens.sources import issue_export as IE

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark, data_dir):
    """The folder, its commits with their files, its issues and landing times, as Python rows."""
    folder = f"{data_dir}/{request.param}"
    seconds = F.unix_seconds("time").alias("at")
    commits = jobs.commits_origin_table(spark, folder).select("*", seconds).drop("time").collect()
    kept = jobs.commits_deduplicated(spark, folder).select("*", seconds).drop("time").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/tracker_items.parquet")
             .select("export_file", "item_no", "item_xml").collect()]
    landed = {r[0]: r[1] / 1e6 for r in spark.read.parquet(f"{folder}/landed_files.parquet")
              .select("path", F.unix_micros("landed_at")).collect()}
    issues = issues_with_origin(items)[0]
    times = {k: dt.datetime.fromtimestamp(v, UTC).replace(tzinfo=None) for k, v in landed.items()}
    latest = {(i["project"], i["story"]): i for i in issues_latest(issues, times)}
    return folder, commits, kept, issues, latest, landed


def _created(issue):
    try:
        return int(parsedate_to_datetime(issue["created"]).timestamp())
    except (TypeError, ValueError):
        return None


def test_last_before_finds_what_a_search_finds(spark):
    rng = random.Random(5)
    events = {(rng.choice("ab"), rng.randint(-50, 50)): i for i in range(60)}
    asked = [(rng.choice("abc"), rng.randint(-60, 60), i) for i in range(200)]
    questions = spark.createDataFrame(asked, "k string, at long, q long")
    table = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()],
                                  "k string, at long, v long")
    for inclusive in (False, True):
        got = {r["q"]: r["found"] and tuple(r["found"]) for r in
               last_before(questions, table, ["k"], 7, inclusive).collect()}
        want = {q: max(((t, v) for (k2, t), v in events.items()
                        if k2 == k and (t < at or inclusive and t == at)), default=None)
                for k, at, q in asked}
        assert got == want


def test_issue_history(spark, data):
    folder, _, _, issues, latest, landed = data
    copies = collections.defaultdict(dict)
    for i in sorted(issues, key=lambda i: (i["export_file"], i["item_no"])):
        copies[i["project"], i["story"]][landed.get(i["export_file"], float("-inf"))] = tuple(
            i[c] for c in ("title", "type", "status", "devs"))
    want = []
    for key, dated in copies.items():
        opened = []
        for at, state in sorted(dated.items(), key=lambda x: x[0]):
            if not opened or opened[-1][1] != state:
                opened.append((at, state))
        ends = [at for at, _ in opened[1:]] + [None]
        want += [(*key, n, state, None if at == float("-inf") else at, end)
                 for n, ((at, state), end) in enumerate(zip(opened, ends), 1)]
    rows = jobs.issue_history(spark, folder).withColumns(
        {c: F.unix_micros(c) / 1e6 for c in ("valid_from", "valid_to")}).collect()
    got = [(*r[:3], tuple(r[3:7]), *r[7:]) for r in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    current = {r[:2]: r[3] for r in got if r[5] is None}
    assert current == {k: tuple(i[c] for c in ("title", "type", "status", "devs"))
                       for k, i in latest.items()}


def test_defect_suspects(spark, data):
    folder, commits, _, _, latest, _ = data
    touched = collections.defaultdict(set)
    for c in commits:
        for f in c["files"]:
            touched[f["path"]].add((-c["at"], c["hash"]))
    want = set()
    for c in commits:
        issue = latest.get((c["project"], c["story"]))
        if issue and issue["type"] == "Defect":
            at = _created(issue)
            for f in c["files"]:
                found = min((x for x in touched[f["path"]] if at is not None and -x[0] < at),
                            default=None)
                want.add((f"{c['project']}-{c['story']}", f["path"], at,
                          found and found[1], found and -found[0]))
    rows = jobs.defect_suspect_commits(spark, folder).withColumns(
        {c: F.unix_seconds(c) for c in ("created", "suspect_time")}).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want and want


def test_release_notes_and_reworked_issues(spark, data):
    folder, _, kept, issues, latest, landed = data
    releases = collections.defaultdict(list)

    def repository(c):
        return c["log_file"].lstrip("_").split("-")[0].split(".")[0]
    for c in kept:
        if c["message"].startswith("Bump-version-to-"):
            releases[repository(c)].append((c["at"], c["hash"], c["message"][16:]))
    want = collections.defaultdict(list)
    for c in kept:
        if c["project"] is not None:
            first = min((r for r in releases[repository(c)] if r[0] >= c["at"]),
                        default=(None,) * 3)
            issue = latest.get((c["project"], c["story"]), {})
            want[repository(c), first[1], first[2], first[0], f"{c['project']}-{c['story']}",
                 issue.get("type"), issue.get("status")].append(c["at"])
    rows = jobs.release_notes(spark, folder).withColumns(
        {c: F.unix_seconds(c) for c in ("released_at", "first_commit")}).collect()
    assert collections.Counter(map(tuple, rows)) == collections.Counter(
        (*k, len(v), min(v)) for k, v in want.items())

    fixed = {}
    for i in issues:
        if i["status"] == "Fixed" and i["export_file"] in landed:
            key = i["project"], i["story"]
            fixed[key] = min(fixed.get(key, float("inf")), landed[i["export_file"]])
    named = collections.defaultdict(list)
    for c in kept:
        if (c["project"], c["story"]) in fixed and L.FIRST_CLOCK <= c["at"] <= landed.get(
                c["log_file"], float("inf")):
            named[c["project"], c["story"]].append(c["at"])
    rows = jobs.reworked_issues(spark, folder).withColumns(
        {"fixed_at": F.unix_micros("fixed_at") / 1e6,
         "last_commit": F.unix_seconds("last_commit")}).collect()
    assert set(map(tuple, rows)) == {
        (*k, fixed[k], sum(t <= fixed[k] for t in v), sum(t > fixed[k] for t in v), max(v))
        for k, v in named.items()}


def test_review_latency(spark, data):
    folder, commits, _, _, latest, _ = data
    named = collections.defaultdict(list)
    for c in commits:
        if (c["project"], c["story"]) in latest:
            named[c["project"], c["story"]].append(c["at"])
    want = set()
    for key, times in named.items():
        at = _created(latest[key])
        ends = min(times), max(times)
        want.add((*key, at, *ends, *(at and t - at for t in ends)))
    rows = jobs.review_latency(spark, folder).withColumns(
        {c: F.unix_seconds(c) for c in ("created", "first_commit", "last_commit")}).collect()
    assert set(map(tuple, rows)) == want


def test_author_identities(spark, data):
    folder, commits, *_ = data
    low = {}

    def root(x):
        while low.setdefault(x, x) != x:
            x = low[x]
        return x
    for r in spark.read.parquet(f"{folder}/contributors.parquet").collect():
        name, email = ((r[c] or "").lower().strip() for c in ("name", "email"))
        if name and email and email != "noreply@example.invalid":
            a, b = sorted((root((0, name)), root((1, email))))
            low[b] = a
    authors = collections.Counter(c["author"] for c in commits)
    person = {a: root((0, a.strip()))[1] for a in authors}
    total = collections.Counter()
    for a, n in authors.items():
        total[person[a]] += n
    got = set(map(tuple, jobs.author_identities(spark, folder).collect()))
    assert got == {(a, person[a], n, total[person[a]]) for a, n in authors.items()}
    assert len(total) < len(authors)


def test_pseudonyms_keep_counts_and_hide_names(spark, scratch):
    names = ["ann", "Ann", "", "é", None]
    for secret in ("s", "long " * 30, ""):
        got = spark.createDataFrame([(n,) for n in names], "n string").select(
            pseudonyms.pseudonym("n", secret)).collect()
        assert [r[0] for r in got] == [None if n is None else hmac.new(
            secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in names]
    assert pseudonyms.kept_secret(spark) == pseudonyms.kept_secret(spark)
    folder = f"{scratch}/exports"
    golden_lines(spark).write.parquet(f"{folder}/log_lines.parquet")
    golden_items(spark).write.parquet(f"{folder}/tracker_items.parquet")
    commits = jobs.pseudonymised_export(spark, folder, "key", f"{scratch}/out")
    named = jobs.commits_table(spark, folder)
    assert commits.columns == ["hash", "author_id", "time", "project", "story", "files"]
    counts = [sorted(r["checkins"] for r in R.checkins_per_author(c).collect())
              for c in (named, commits.withColumnRenamed("author_id", "author"))]
    assert counts[0] == counts[1]
    issues = spark.read.parquet(f"{scratch}/out/issues")
    paired = [sorted(tuple(r)[1:] for r in R.stories_paired(i).collect())
              for i in (jobs.issues_table(spark, folder), issues)]
    assert paired[0] == paired[1] and len(issues.collect()) == len(GOLDEN_ISSUES)
    assert sum(r["devs"] is None for r in issues.collect()) == 2
