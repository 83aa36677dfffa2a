"""Issue-export ingest: ``<item>`` elements of tracker XML exports into typed issues.

Each raw row holds one ``<item>`` as text. Spark's native XML reader
(``from_xml``) parses it against an explicit schema on the executors, with
surrounding white space kept so that text stays untrimmed. Items that are not
well-formed land in the corrupt-record column and go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import sql_literal
from ..schema import ITEM_XML_DDL
from .export_folder import ISSUE_SUFFIX, is_read_file

# An issue key: a project without '-', '-', then the story number.
KEY_PATTERN = r"^(?s)([^-]+)-([0-9]+)\z"
# Substring that marks the developer custom field (case-sensitive).
DEVELOPER_FIELD = "Developer"

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}

# The item without comments and CDATA sections, whose text may look like tags.
PLAIN_ITEM = r"""CASE WHEN contains(item_xml, '<!')
    THEN regexp_replace(item_xml, r'(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->', '') ELSE item_xml END"""
# Whether anything but white space follows the end of the root element.
TRAILING = r"""(contains(plain, '</item') AND btrim(regexp_replace(
    substring(plain, locate('</item', plain)), r'^</item\s*>', ''), ' \t\r\n') <> '')"""

ISSUE_REASONS = ("malformed_xml", "missing_key", "bad_key", "story_out_of_range")

ISSUE_COLUMNS = ("title", "project", "story", "type", "status", "devs")
QUARANTINE_COLUMNS = ("export_file", "item_no", "reason")


def select_tracker_items(items: DataFrame, suffix: str = ISSUE_SUFFIX) -> DataFrame:
    """Items of the read issue-export files only."""
    return items.where(is_read_file("export_file", suffix))


def parse_items(items: DataFrame, developer_field: str = DEVELOPER_FIELD) -> DataFrame:
    """Parse every item; reason is null for an item that becomes an issue."""
    options = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in XML_OPTIONS.items())
    staged = items.selectExpr("*", f"{PLAIN_ITEM} AS plain").selectExpr(
        "export_file", "item_no",
        # Generated from an array of one, an item is parsed once: Spark would copy the call
        # into every filter and column that uses it.
        f"explode(array(from_xml(item_xml, {sql_literal(ITEM_XML_DDL)}, map({options})))) AS x",
        # The reader stops after the first root element; more text makes the item malformed.
        f"{TRAILING} AS trailing")
    return issue_fields(staged, developer_field)


def issue_fields(staged: DataFrame, developer_field: str = DEVELOPER_FIELD) -> DataFrame:
    """Issue columns and the reason for a bad item, from export_file, item_no
    and x, the item read with the item schema (including _corrupt_record).

    Written as SQL expressions so that the projection is handed to Spark in
    one call.
    """
    kp = sql_literal(KEY_PATTERN)
    story = f"try_cast(regexp_extract(x.key, {kp}, 2) AS INT)"
    first_dev_field = (f"get(filter(x.customfields.customfield, f -> "
                       f"coalesce(contains(f.customfieldname, {sql_literal(developer_field)}), "
                       f"false)), 0)")
    r = ISSUE_REASONS
    return staged.selectExpr(
        "export_file", "item_no",
        f"""CASE WHEN x._corrupt_record IS NOT NULL OR trailing THEN '{r[0]}'
                 WHEN x.key IS NULL THEN '{r[1]}'
                 WHEN NOT x.key RLIKE {kp} THEN '{r[2]}'
                 WHEN {story} IS NULL THEN '{r[3]}' END AS reason""",
        "coalesce(x.title, '') AS title",
        f"regexp_extract(x.key, {kp}, 1) AS project",
        f"{story} AS story",
        "coalesce(x.type, '') AS type",
        "coalesce(x.resolution, '') AS status",
        # The first matching field gives the values; [] when it has none.
        f"""CASE WHEN {first_dev_field} IS NOT NULL
                 THEN coalesce({first_dev_field}.customfieldvalues.customfieldvalue,
                               CAST(array() AS ARRAY<STRING>)) END AS devs""",
        "x.created AS created")


def _fail_on_invalid(parsed: DataFrame) -> DataFrame:
    # The check sits in a filter so that column pruning cannot remove it.
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid issue item in "), F.col("export_file"),
                               F.lit(" at item "), F.col("item_no").cast("string"),
                               F.lit(": "), F.col("reason")))))


def issues_with_origin(items: DataFrame, strict: bool = False,
                       suffix: str = ISSUE_SUFFIX) -> DataFrame:
    """Valid issues with the export file and item position they came from."""
    parsed = parse_items(select_tracker_items(items, suffix))
    if strict:
        parsed = _fail_on_invalid(parsed)
    return parsed.where(F.col("reason").isNull()).drop("reason")


def ingest_issue_export(items: DataFrame, strict: bool = False,
                        suffix: str = ISSUE_SUFFIX) -> DataFrame:
    """The typed issues table: one row per valid item, repeats kept."""
    return issues_with_origin(items, strict, suffix).select(*ISSUE_COLUMNS)


def issue_item_quarantine(items: DataFrame, suffix: str = ISSUE_SUFFIX) -> DataFrame:
    """Items of read files that cannot become issues, with the first reason."""
    return (parse_items(select_tracker_items(items, suffix))
            .where(F.col("reason").isNotNull())
            .select("export_file", "item_no", "reason"))


def issue_developers(issues: DataFrame) -> DataFrame:
    """One row per developer entry of each issue, with its 1-based position."""
    return (issues
            .select("project", "story", "type", "status",
                    F.posexplode("devs").alias("pos0", "dev"))
            .select("project", "story", "type", "status",
                    (F.col("pos0") + 1).cast("int").alias("pos"), "dev"))
