"""Derived columns used by the reports, as native Spark column expressions.

Every function maps columns to a column, so Catalyst can fold them into the
surrounding projection and whole-stage code generation; none needs a UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default source-code extensions of the code-file reports.
CODE_EXTENSIONS = ("java", "rb", "js", "htm", "html", "jsp", "css")

# A commit subject that starts with an issue key: optional white space, a
# project without '-', '-', the story number, then the rest of the message.
SUBJECT_KEY_PATTERN = r"^(?s)\s*([^-]+)-([0-9]+)(.*)\z"


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subject_has_key(subject: Column | str) -> Column:
    """True when the subject starts with an issue key."""
    return _col(subject).rlike(SUBJECT_KEY_PATTERN)


def subject_project(subject: Column | str) -> Column:
    """Upper-cased project of the subject's key; null when there is no key."""
    s = _col(subject)
    return F.when(subject_has_key(s), F.upper(F.regexp_extract(s, SUBJECT_KEY_PATTERN, 1)))


def subject_story_digits(subject: Column | str) -> Column:
    """Digits of the subject's story number as text; null when there is no key."""
    s = _col(subject)
    return F.when(subject_has_key(s), F.regexp_extract(s, SUBJECT_KEY_PATTERN, 2))


def subject_story(subject: Column | str) -> Column:
    """Story number of the subject's key; null without a key or over 32 bits."""
    return subject_story_digits(subject).try_cast("int")


def subject_message(subject: Column | str) -> Column:
    """The subject after its key, or the whole subject when it has none."""
    s = _col(subject)
    return F.when(subject_has_key(s), F.regexp_extract(s, SUBJECT_KEY_PATTERN, 3)).otherwise(s)


def commit_author(author: Column | str) -> Column:
    """Author names are merged across case; white space is kept."""
    return F.lower(_col(author))


def commit_time(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(epoch_seconds))


def local_time(ts: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time of an instant in time zone ``tz``, as TIMESTAMP_NTZ.

    The result does not depend on the session time zone, so calendar fields
    taken from it are the same on every cluster.
    """
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def year_in(ts: Column | str, tz: str = "UTC") -> Column:
    return F.year(local_time(ts, tz))


def month_in(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar month 1-12 in ``tz``."""
    return F.month(local_time(ts, tz))


def month_name_in(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar month in ``tz`` shown as 'Jan' to 'Dec'."""
    return F.date_format(local_time(ts, tz), "MMM")


def story_id(project: Column | str, story: Column | str) -> Column:
    """'PROJECT-n', null when either part is null."""
    return F.concat(_col(project), F.lit("-"), _col(story).cast("string"))


def workspace(path: Column | str) -> Column:
    """Top-level directory of a path.

    The text before the first '/' that is not the path's first character, with
    every '/' and '"' removed; null when there is no such '/'. So a quoted
    path '"shop/x.html"' is in 'shop', '//a' in '' and 'README' in none.
    """
    p = _col(path)
    n = F.locate("/", p, 2)
    return F.when(n > 0, F.translate(F.substring(p, F.lit(1), n - 1), '/"', ""))


def is_of_type(path: Column | str, extensions: Sequence[str] = CODE_EXTENSIONS) -> Column:
    """True when the path ends with '.' plus one of the extensions (case-sensitive)."""
    p = _col(path)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | p.endswith("." + ext)
    return cond
