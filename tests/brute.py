"""Plain-Python versions of the issue-side jobs, to check the Spark plans against."""

from __future__ import annotations

import collections
import datetime as dt
import re
import xml.etree.ElementTree as ET

KEY = re.compile(r"([^-]+)-([0-9]+)", re.S)
INT_MAX = 2**31 - 1


def read_file(name: str, suffix: str) -> bool:
    return "/" not in name and name.endswith(suffix)


def parse_item(xml: str):
    """(reason, issue-dict) for one exported item."""
    try:
        e = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed_xml", None
    key = e.find("key")
    if key is None:
        return "missing_key", None
    text = key.text or ""
    m = KEY.fullmatch(text)
    if not m:
        return "bad_key", None
    if int(m.group(2)) > INT_MAX:
        return "story_out_of_range", None
    devs = None
    for cf in e.findall("customfields/customfield"):
        if "Developer" in (cf.findtext("customfieldname") or ""):
            devs = [v.text or "" for v in cf.findall("customfieldvalues/customfieldvalue")]
            break
    return None, {
        "title": e.findtext("title") or "",
        "project": m.group(1), "story": int(m.group(2)),
        "type": e.findtext("type") or "", "status": e.findtext("resolution") or "",
        "devs": devs,
        "created": e.findtext("created"),
    }


def issues_with_origin(items):
    """items: iterable of (export_file, item_no, item_xml)."""
    out, bad = [], []
    for f, n, x in items:
        if not read_file(f, ".jira"):
            continue
        reason, issue = parse_item(x)
        if reason:
            bad.append((f, n, reason))
        else:
            out.append(dict(issue, export_file=f, item_no=n))
    return out, bad


def _order(landed):
    def key(i):
        t = landed.get(i["export_file"])
        return (t is not None, t or dt.datetime.min, i["export_file"], i["item_no"])
    return key


def issues_latest(issues, landed):
    best = {}
    k = _order(landed)
    for i in issues:
        key = (i["project"], i["story"])
        if key not in best or k(i) > k(best[key]):
            best[key] = i
    return list(best.values())


def issue_status_changes(issues, landed):
    groups = collections.defaultdict(list)
    for i in issues:
        groups[(i["project"], i["story"])].append(i)
    out = []
    for (p, s), g in groups.items():
        versions = {(i["status"], None if i["devs"] is None else tuple(i["devs"])) for i in g}
        if len(versions) < 2:
            continue
        g = sorted(g, key=_order(landed))
        out.append((p, s, len(g), g[0]["status"], g[-1]["status"], g[0]["devs"], g[-1]["devs"]))
    return out


def developer_issue_counts(latest):
    c = collections.defaultdict(lambda: [0, 0, 0])
    for i in latest:
        devs = i["devs"] or []
        for d in set(devs):
            c[d][0] += 1
            c[d][1] += i["status"] == "Fixed"
            c[d][2] += len(devs) >= 2
    return [(d, *v) for d, v in c.items()]


def developer_pairs(latest):
    c = collections.Counter()
    for i in latest:
        ds = sorted(set(i["devs"] or []))
        for a in range(len(ds)):
            for b in range(a + 1, len(ds)):
                c[(ds[a], ds[b])] += 1
    return [(a, b, n) for (a, b), n in c.items()]


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = []
    for members in groups.values():
        rep = min(members)
        out.extend((m, rep, len(members)) for m in members)
    return out


def pairing_teams(issues):
    nodes, edges = set(), []
    for i in issues:
        ds = list(dict.fromkeys(i["devs"] or []))
        nodes.update(ds)
        edges.extend((ds[0], d) for d in ds[1:])
    return components(nodes, edges)


def types_and_status_rollup(issues):
    c = collections.Counter()
    for i in issues:
        p, t, s = i["project"], i["type"], i["status"]
        for k in ((p, t, s), (p, t, None), (p, None, None), (None, None, None)):
            c[k] += 1
    return [(*k, n) for k, n in c.items()]
