"""Small inputs built by the tests, in the shape of the raw export tables."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from repolens.schema import LANDED_FILES, LOG_LINES, TRACKER_ITEMS


def log_lines_df(spark: SparkSession, files: dict[str, str], crlf: set[str] = frozenset(),
                 step: int = 1) -> DataFrame:
    """One row per line of each commit-log text; ``step`` spaces the line numbers."""
    rows = []
    for name, text in files.items():
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, line in enumerate(lines):
            rows.append((name, (i + 1) * step, line + ("\r" if name in crlf else "")))
    return spark.createDataFrame(rows, LOG_LINES)


def item_xml(key, type_="Defect", resolution="Fixed", devs=None, title=None,
             field="Developers", extra_fields=()):
    """An exported <item> as text. ``devs`` None means no developer field."""
    parts = ["<item>"]
    parts.append(f"<title>{escape(title if title is not None else f'[{key}] t')}</title>")
    if key is not None:
        parts.append(f'<key id="1">{escape(key)}</key>')
    parts.append(f'<type id="1">{escape(type_)}</type>')
    parts.append('<status id="6">Closed</status>')
    if resolution is not None:
        parts.append(f'<resolution id="1">{escape(resolution)}</resolution>')
    fields = list(extra_fields)
    if devs is not None:
        fields.append((field, devs))
    if fields:
        parts.append("<customfields>")
        for name, values in fields:
            vals = "".join(f"<customfieldvalue>{escape(v)}</customfieldvalue>" for v in values)
            parts.append(f'<customfield id="c"><customfieldname>{escape(name)}</customfieldname>'
                         f"<customfieldvalues>{vals}</customfieldvalues></customfield>")
        parts.append("</customfields>")
    parts.append("</item>")
    return "\n    ".join(parts)


def tracker_items_df(spark: SparkSession, items: list[tuple[str, str]]) -> DataFrame:
    """Rows (export_file, item_xml); item_no counts from 1 within each file."""
    seen: dict[str, int] = {}
    rows = []
    for f, x in items:
        seen[f] = seen.get(f, 0) + 1
        rows.append((f, seen[f], x))
    return spark.createDataFrame(rows, TRACKER_ITEMS)


def landed_df(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    rows = [(p, dt.datetime.fromisoformat(t)) for p, t in files.items()]
    return spark.createDataFrame(rows, LANDED_FILES)


def rows(df: DataFrame) -> list[list]:
    return [list(r) for r in df.collect()]


# The golden input, made up for the tests: two commit logs and two issue exports.
A_COMMIT = """=====
a1;Ann;1325376000;JPN-1-fix-price
10\t2\tpacman/src/ProductService.java
3\t1\tpacman/web/cart.js
-\t-\tassets/logo.png

=====
a2;ANN;1328054399;jpn-001-follow-up
1\t1\tpacman/src/ProductService.java
4\t0\tREADME

=====
a3;Bob;1328054400;JPN-0-hotfix
5\t5\tshop/app.rb
2\t0\tpacman/src/ProductService.java

=====
a4;Bob;1328054400;Merge-branch-JPN-2
=====
a5;Cy;1333238400;BLINK-7-new-page
7\t0\t"shop/caf\\303\\251.html"
0\t0\tshop/ProductService.java
6\t3\tpacman/test/ProductServiceTest.java
"""

B_COMMIT = """=====
b1;Ann;1328054400;JPN-3-try
8\t8\tshop/app.rb
1\t0\tshop/Main.JAVA

=====
b2;Di;1356998400;bump-2-icons
-\t-\tassets/icon.png

=====
b3;Bob;1356998400;tidy
1\t9\tpacman/src/ProductDataService.java
"""

GOLDEN_ISSUES = [
    ("a.jira", "JPN-1", "Defect", "Fixed", ["ann", "bob"]),
    ("a.jira", "JPN-2", "Defect", "Fixed", ["ann"]),
    ("a.jira", "JPN-3", "Defect", "Unresolved", None),
    ("a.jira", "JPN-4", "Story", "Fixed", []),
    ("a.jira", "BLINK-7", "Story", "Fixed", ["ann", "cy"]),
    ("a.jira", "BLINK-8", "Story", "Fixed", ["ann", "bob", "bob"]),
    ("a.jira", "BLINK-9", "Story", "Unresolved", ["bob"]),
    ("a.jira", "BLINK-10", "Story", "Fixed", ["Cy"]),
    ("b.jira", "JPN-1", "Defect", "Fixed", ["ann", "bob"]),
    ("b.jira", "JPN-2", "Defect", "Fixed", ["ann"]),
    ("b.jira", "jpn-3", "Defect", "Fixed", None),
]


def golden_lines(spark: SparkSession) -> DataFrame:
    return log_lines_df(spark, {"a.commit": A_COMMIT, "b.commit": B_COMMIT}, crlf={"b.commit"})


def golden_items(spark: SparkSession) -> DataFrame:
    return tracker_items_df(spark, [(f, item_xml(k, t, r, d)) for f, k, t, r, d in GOLDEN_ISSUES])
