"""URL lists as they stood when each page was fetched.

Lists change: an entry is added, replaced or withdrawn on some date. The dated
entries of a domain or path become intervals, each valid until the next entry
for the same name, and every capture is held against the intervals that cover
its fetch time. The most specific name decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import stored

BLOCK, ALLOW, WITHDRAWN = "block", "allow", "withdrawn"


def _bare(url: Column) -> Column:
    """A URL or list entry without scheme, user, port, query and final slash.

    The host is in lower case and without a final dot; paths keep their case.
    """
    bare = F.regexp_replace(F.btrim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    bare = F.regexp_replace(bare, r"^[^/@]*@", "")
    host = F.rtrim(F.lower(F.regexp_extract(bare, r"^(\[[^\]/]*\]|[^/:]*)", 1)), F.lit("."))
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/]*", ""), r"/+$", ""))


def with_names(rows: DataFrame, url_col: str) -> DataFrame:
    """``rows`` with names_: what lists may call the URL by.

    These are its domain, the domains above it, and the paths that lead to it.
    """
    parts = rows.withColumn("path_", F.split(_bare(F.col(url_col)), "/")).withColumn(
        "host_", F.split(F.col("path_")[0], r"\."))
    return parts.withColumn("names_", F.expr("""array_remove(array_union(
        transform(host_, (x, i) -> array_join(slice(host_, i + 1, size(host_)), '.')),
        transform(path_, (x, i) -> array_join(slice(path_, 1, i + 1), '/'))), '')""")
                            ).drop("path_", "host_")


def intervals(entries: DataFrame) -> DataFrame:
    """Validity of dated entries (name, verdict, listed_at): name, verdict, since, until.

    Of entries with equal name and time, block counts before allow, and allow
    before withdrawn. Entries without a name, time or known verdict are ignored.
    """
    order = F.array_position(F.array(*map(F.lit, (WITHDRAWN, ALLOW, BLOCK))), F.col("verdict"))
    clean = (entries.select(_bare(F.col("name")).alias("name"), "listed_at", "verdict")
             .where((F.col("name") != "") & F.col("listed_at").isNotNull() & (order > 0))
             .groupBy("name", "listed_at").agg(F.max_by("verdict", order).alias("verdict")))
    until = F.lead("listed_at").over(W.partitionBy("name").orderBy("listed_at"))
    return clean.select("name", "verdict", F.col("listed_at").alias("since"),
                        until.alias("until")).where(F.col("verdict") != WITHDRAWN)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) and what the lists said at that time.

    Adds blocked (boolean), list_name (the entry that decided) and listed_since; without an active
    entry, blocked is false and the others null. So it is for captures without
    a URL or time. All rows stay, repeated ones too; empty tables are fine.
    """
    valid = stored(intervals(entries), "list-intervals")
    # Each URL and time once, however many captures share it.
    asked = captures.where("url is not null and fetched_at is not null").select(
        F.col("url").alias("url_"), F.col("fetched_at").alias("at_")).distinct()
    active = (with_names(asked, "url_").select("url_", "at_", F.explode("names_").alias("name"))
              .join(valid, "name")
              .where("since <= at_ and (until is null or at_ < until)"))
    verdicts = active.groupBy("url_", "at_").agg(F.max_by(
        F.struct("verdict", "name", "since"), F.struct(F.length("name"), "name")).alias("hit_"))
    joined = captures.join(verdicts, (F.col("url") == F.col("url_"))
                           & (F.col("fetched_at") == F.col("at_")), "left")
    return joined.withColumns({
        "blocked": F.coalesce(F.col("hit_.verdict") == BLOCK, F.lit(False)),
        "list_name": F.col("hit_.name"), "listed_since": F.col("hit_.since"),
    }).drop("url_", "at_", "hit_")
