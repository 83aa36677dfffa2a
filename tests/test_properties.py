"""Properties of the reports over generated commit logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import log_lines_df, rows
from repolens.plans import reports as R
from repolens.sources import commit_log as CL

# Made-up authors, subjects and paths for generated logs.
AUTHORS = ["Ann", "ANN", "bob", "Bob ", "Cy; Li", ""]
SUBJECTS = ["JPN-1-fix", "jpn-01-x", "BLINK-7-y", "tidy", "Merge-branch-JPN-2", "JPN-0-hotfix"]
PATHS = ["pacman/a.java", "pacman/b.js", "shop/c.rb", "README", '"shop/d.html"', "-unknown-/e.css"]

record = st.tuples(
    st.integers(0, 10**6), st.sampled_from(AUTHORS), st.integers(0, 2 * 10**9),
    st.sampled_from(SUBJECTS),
    st.lists(st.tuples(st.one_of(st.integers(0, 50).map(str), st.just("-")),
                       st.integers(0, 50), st.sampled_from(PATHS)), max_size=4))


def _text(recs):
    out = []
    for h, a, t, s, files in recs:
        out.append(f"=====\n{h:x};{a};{t};{s}")
        for added, removed, p in files:
            out.append(f"{added}\t{'-' if added == '-' else removed}\t{p}")
        out.append("")
    return "\n".join(out) + "\n"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=12), st.integers(1, 3))
def test_counts_add_up_and_file_spread_does_not_matter(spark, recs, parts):
    one = CL.ingest_commit_log(log_lines_df(spark, {"all.commit": _text(recs)}))
    files = {f"p{i}.commit": _text(recs[i::parts]) for i in range(parts)}
    spread = CL.ingest_commit_log(log_lines_df(spark, files))
    n = rows(R.number_of_commits(one))[0][0]
    assert n == len(recs)
    assert sum(r[1] for r in rows(R.checkins_per_author(one))) == n
    assert sum(r[1] for r in rows(R.checkins_per_project(one))) == n
    n_changes = sum(1 for r in recs for f in r[4] if f[0] != "-")
    assert sum(r[2] for r in rows(R.times_author_modified_file(one))) == n_changes
    per_ws = {}
    for w, _, c in rows(R.commits_per_workspace_per_project(one)):
        per_ws[w] = per_ws.get(w, 0) + c
    # commits_per_workspace labels root files '-unknown-' after counting, so a
    # real '-unknown-' directory keeps its own row next to that label.
    cpw = rows(R.commits_per_workspace(one))
    real = {}
    for w, c in cpw:
        real.setdefault(w, []).append(c)
    for w, c in per_ws.items():
        assert c in real[w]
    for name in ("checkins_per_author", "modifications_per_author", "commits_per_workspace",
                 "times_author_modified_file", "most_changed_code_files"):
        assert rows(getattr(R, name)(one)) == rows(getattr(R, name)(spread))
