"""Jobs that keep tables: what is stored, reruns, and items with text after the root."""

from helpers import item_xml, tracker_items_df
from repolens import jobs, stored_tables
from repolens import publish as P
from repolens.sources import issue_export as IE


def test_a_rerun_leaves_the_table_as_it_was(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = jobs.issues_latest(spark, folder, f"{scratch}/latest")
    before = sorted(map(str, first.collect()))
    jobs.issues_latest(spark, folder, f"{scratch}/latest")
    stored = stored_tables.newest_version(spark, first.schema, f"{scratch}/latest")
    assert before and sorted(map(str, stored.collect())) == before
    assert stored.count() == stored.select("project", "story").distinct().count()


def test_text_after_the_item_is_malformed(spark):
    good = item_xml("JPN-1")
    rows = [good, good + "junk", good + "<x>", good + good, good + " \n", good + "<!-- note -->",
            good.replace("<title>", "<title><![CDATA[</item> x]]>")]
    items = tracker_items_df(spark, [("a.jira", x) for x in rows])
    bad = IE.issue_item_quarantine(items).collect()
    assert sorted((r["item_no"], r["reason"]) for r in bad) == [
        (2, "malformed_xml"), (3, "malformed_xml"), (4, "malformed_xml")]


def test_resume_recomputes_for_other_inputs_and_parameters(spark, data_dir, scratch):
    one, other = f"{data_dir}/sf0.001", f"{data_dir}/odd"
    names = ["issue_types_and_status"]
    P.publish_all_reports(spark, one, names, scratch)
    def resumed(folder, parameters=None):
        return P.resume_report_batch(spark, folder, names, scratch,
                                     parameters=parameters).first()["recomputed"]
    assert not resumed(one) and resumed(other) and not resumed(other)
    assert resumed(other, {"issue_types_and_status": {"project": "OPS"}})
