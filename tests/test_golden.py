"""The sixteen reports on a small hand-checked input, rows and order exact."""

import pytest

from helpers import golden_items, golden_lines, rows
from repolens.plans import reports as R
from repolens.sources import commit_log as CL
from repolens.sources import issue_export as IE

EXPECTED = {
    "number_of_commits": [[8]],
    "checkins_per_author": [["ann", 3], ["bob", 3], ["cy", 1], ["di", 1]],
    "modifications_per_author": [["ann", 27, 12], ["bob", 8, 14], ["cy", 13, 3]],
    "checkins_per_project": [["JPN", 4], ["-none-", 2], ["BLINK", 1], ["BUMP", 1]],
    "commits_per_workspace": [["pacman", 5], ["shop", 3], ["-unknown-", 1]],
    "commits_per_workspace_per_project": [
        ["pacman", "JPN", 3], ["shop", "JPN", 2], ["pacman", "-none-", 1],
        ["pacman", "BLINK", 1], ["shop", "BLINK", 1]],
    "committers_per_workspace": [["pacman", 3, "ann, bob, cy"], ["shop", 3, "ann, bob, cy"]],
    "committers_per_workspace_per_month": [
        ["pacman", 2012, "Jan", 1], ["pacman", 2012, "Feb", 1], ["pacman", 2012, "Apr", 1],
        ["pacman", 2013, "Jan", 1], ["shop", 2012, "Feb", 2], ["shop", 2012, "Apr", 1]],
    "most_changed_code_files": [
        ["pacman/src/ProductService.java", 3], ["shop/app.rb", 2],
        ["pacman/src/ProductDataService.java", 1], ["pacman/test/ProductServiceTest.java", 1],
        ["pacman/web/cart.js", 1], ["shop/ProductService.java", 1]],
    "times_author_modified_file": [
        ["pacman/src/ProductService.java", "ann", 2], ['"shop/caf\\303\\251.html"', "cy", 1],
        ["README", "ann", 1], ["pacman/src/ProductDataService.java", "bob", 1],
        ["pacman/src/ProductService.java", "bob", 1],
        ["pacman/test/ProductServiceTest.java", "cy", 1], ["pacman/web/cart.js", "ann", 1],
        ["shop/Main.JAVA", "ann", 1], ["shop/ProductService.java", "cy", 1],
        ["shop/app.rb", "ann", 1], ["shop/app.rb", "bob", 1]],
    "stories_touching_files": [["pacman/src/ProductService.java", "JPN-0, JPN-1"],
                               ["pacman/test/ProductServiceTest.java", "BLINK-7"]],
    "issue_types_and_status": [["Defect", "Fixed", 4], ["Defect", "Unresolved", 1],
                               ["Story", "Fixed", 1]],
    "pairing_rate": [["BLINK", False, 1], ["BLINK", True, 2], ["JPN", False, 3],
                     ["JPN", True, 2], ["jpn", False, 1]],
    "stories_paired": [["ann", 2, 2], ["bob", 2, 1]],
    "checkins_per_story": [["JPN-1", 2], ["JPN-2", 0], ["JPN-2", 0]],
    "most_modified_files_in_bug_fixes": [
        ["pacman/src/ProductService.java", 5], ["shop/app.rb", 3], ["README", 2],
        ["pacman/web/cart.js", 2], ["shop/Main.JAVA", 2]],
}

COMMIT_REPORTS = ["number_of_commits", "checkins_per_author", "modifications_per_author",
                  "checkins_per_project", "commits_per_workspace",
                  "commits_per_workspace_per_project", "committers_per_workspace",
                  "committers_per_workspace_per_month", "most_changed_code_files",
                  "times_author_modified_file", "stories_touching_files"]
ISSUE_REPORTS = ["issue_types_and_status", "pairing_rate", "stories_paired"]
BOTH = ["checkins_per_story", "most_modified_files_in_bug_fixes"]


@pytest.fixture(scope="module")
def tables(spark):
    commits = CL.ingest_commit_log(golden_lines(spark)).cache()
    issues = IE.ingest_issue_export(golden_items(spark)).cache()
    return commits, issues


@pytest.mark.parametrize("name", COMMIT_REPORTS + ISSUE_REPORTS + BOTH)
def test_report(tables, name):
    commits, issues = tables
    fn = getattr(R, name)
    if name in COMMIT_REPORTS:
        df = fn(commits)
    elif name in ISSUE_REPORTS:
        df = fn(issues)
    else:
        df = fn(commits, issues)
    assert rows(df) == EXPECTED[name]


def test_commit_fields(tables):
    commits, _ = tables
    got = {r["hash"]: r for r in commits.collect()}
    assert set(got) == {"a1", "a2", "a3", "a4", "a5", "b1", "b2", "b3"}
    assert (got["a2"]["project"], got["a2"]["story"], got["a2"]["message"]) == ("JPN", 1, "-follow-up")
    assert (got["a4"]["project"], got["a4"]["story"]) == (None, None)
    assert got["a4"]["files"] == []
    assert got["b2"]["files"] == []
    assert (got["b2"]["project"], got["b2"]["story"]) == ("BUMP", 2)
    assert [f["path"] for f in got["a1"]["files"]] == ["pacman/src/ProductService.java",
                                                      "pacman/web/cart.js"]
    assert got["b3"]["files"][0]["path"] == "pacman/src/ProductDataService.java"


def test_issue_fields(tables):
    _, issues = tables
    got = sorted(rows(issues.select("project", "story", "type", "status", "devs")),
                 key=lambda r: (r[0], r[1], str(r[4])))
    assert ["JPN", 3, "Defect", "Unresolved", None] in got
    assert ["JPN", 4, "Story", "Fixed", []] in got
    assert ["BLINK", 8, "Story", "Fixed", ["ann", "bob", "bob"]] in got
    assert ["jpn", 3, "Defect", "Fixed", None] in got
    assert len(got) == 11
