"""The export folder: which landed files each ingest reads, and the raw tables.

An export folder holds commit-log dumps (``*.commit``) and issue-tracker
exports (``*.jira``) side by side with notes, drafts, backups and archived
subfolders. Only files directly in the folder whose name ends with the
ingest's suffix (compared case-sensitively) are read; a leading '.' or '_'
does not hide a file. Selection is a column predicate on the file name, so it
runs inside the scan's filter and never lists files on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SUFFIX = ".commit"
ISSUE_SUFFIX = ".jira"
DEFAULT_SUFFIXES = (COMMIT_SUFFIX, ISSUE_SUFFIX)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every commit-log file: log_file, line_no, line."""
    return spark.read.parquet(table_path(folder, "log_lines"))


def read_tracker_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every issue-export file: export_file, item_no, item_xml."""
    return spark.read.parquet(table_path(folder, "tracker_items"))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the export folder: path, landed_at."""
    return spark.read.parquet(table_path(folder, "landed_files"))


def is_read_file(path: Column | str, suffix: str) -> Column:
    """True for a file directly in the export folder whose name ends with ``suffix``."""
    p = F.col(path) if isinstance(path, str) else path
    return ~p.contains("/") & p.endswith(suffix)


def export_files_read(landed: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Landed files that an ingest reads, with the suffix that selected them.

    Empty files are listed as well, since the listing, not the content,
    decides what is read. No matching file gives no rows.
    """
    suffixes = list(suffixes)
    if not suffixes:
        return landed.select(F.col("path"), F.lit(None).cast("string").alias("kind"),
                             F.col("landed_at")).limit(0)
    kind = F.lit(None).cast("string")
    for s in reversed(suffixes):
        kind = F.when(F.col("path").endswith(s), F.lit(s)).otherwise(kind)
    return (landed
            .where(~F.col("path").contains("/") & kind.isNotNull())
            .select("path", kind.alias("kind"), "landed_at"))


def unread_export_files(landed: DataFrame, log_lines: DataFrame, tracker_items: DataFrame,
                        suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Landed files that no ingest reads, with why, so misplaced exports get noticed.

    reason is 'subfolder' for a path with '/', 'suffix_case' when the name
    ends with an ingest suffix in another case, else 'other_suffix'.
    has_content tells whether the file has lines or items in the raw tables.
    """
    read = export_files_read(landed, suffixes).select("path")
    unread = landed.join(read, "path", "left_anti")
    lowered = [s.lower() for s in suffixes]
    case_only = F.lit(False)
    for s in lowered:
        case_only = case_only | F.lower(F.col("path")).endswith(s)
    reason = (F.when(F.col("path").contains("/"), "subfolder")
              .when(case_only, "suffix_case")
              .otherwise("other_suffix"))
    # One row per file that has content; partial aggregation keeps this to
    # about one row per file and task before the shuffle.
    with_content = (log_lines.select(F.col("log_file").alias("path"))
                    .unionByName(tracker_items.select(F.col("export_file").alias("path")))
                    .distinct()
                    .withColumn("has_content", F.lit(True)))
    return (unread.join(with_content, "path", "left")
            .select("path", reason.alias("reason"),
                    F.coalesce(F.col("has_content"), F.lit(False)).alias("has_content")))
