"""Schemas of the raw export tables and of the parsed commits and issues tables."""

from pyspark.sql import types as T

# Raw inputs: one row per line of a commit-log file, per <item> of an issue
# export, and per file that landed in the export folder.
LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TRACKER_ITEMS = T.StructType([
    T.StructField("export_file", T.StringType(), False),
    T.StructField("item_no", T.LongType(), False),
    T.StructField("item_xml", T.StringType(), False),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])

FILE_CHANGE = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("added", T.IntegerType(), True),
    T.StructField("removed", T.IntegerType(), True),
])

COMMITS = T.StructType([
    T.StructField("hash", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("time", T.TimestampType(), True),
    T.StructField("project", T.StringType(), True),
    T.StructField("story", T.IntegerType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("files", T.ArrayType(FILE_CHANGE, True), True),
])

ISSUES = T.StructType([
    T.StructField("title", T.StringType(), True),
    T.StructField("project", T.StringType(), True),
    T.StructField("story", T.IntegerType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("devs", T.ArrayType(T.StringType(), True), True),
])

# The parts of an exported <item> that the issue parser reads. Other children
# (description, status, assignee, ...) are skipped by the XML reader. The
# corrupt-record column catches items that are not well-formed XML.
ITEM_XML_DDL = (
    "title string, key string, type string, resolution string, created string, "
    "customfields struct<customfield: array<struct<customfieldname: string, "
    "customfieldvalues: struct<customfieldvalue: array<string>>>>>, "
    "_corrupt_record string"
)
