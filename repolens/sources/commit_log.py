"""Commit-log ingest: lines of ``git log --numstat`` dumps into typed commits.

The dumps come from ``git log --numstat -w --pretty=format:'=====%n%H;%an;%at;%f'``.
A line ``=====`` opens a record, the next non-empty line is the header
``hash;author;epoch;subject``, and every further non-empty line is a numstat
line ``added <ws> removed <ws> path``. Binary files show ``-`` counts and are
dropped; the commit stays.

The raw table has one row per line, with the line's position in its file.
Records are rebuilt without ever sending a whole file to one task: the lines
are cut into fixed-size buckets of positions, and a small per-bucket summary
tells where the record starts that is open when a bucket begins. Each line goes
to the bucket in which its record starts, so a record lies whole in one task and
lines are shuffled once. There a running maximum gives every line the position of
the separator that opened its record, each line is parsed on its own in generated
code, and one group-by folds a record's lines with typed aggregates: validity
flags, the header and the ordered list of file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.columns import sql_literal as _lit
from .export_folder import COMMIT_SUFFIX, is_read_file

SEPARATOR = "====="

# Header line: hash of digits and lower-case letters, author (greedy, so it may
# hold ';'), epoch seconds, hyphenated subject. Matched against the whole line.
HEADER_PATTERN = r"^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)\z"
# A numstat count: digits, or '-' for a binary file.
COUNT_PATTERN = r"^[0-9-]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Largest epoch second whose microsecond timestamp fits in 64 bits.
MAX_EPOCH_SECONDS = 9223372036854

# Quarantine reasons, in order of precedence.
REASONS = ("text_before_separator", "bad_header", "bad_numstat", "number_out_of_range")

DEFAULT_BUCKET_LINES = 1 << 15


def select_log_lines(lines: DataFrame, suffix: str = COMMIT_SUFFIX) -> DataFrame:
    """Lines of the read commit-log files only."""
    return lines.where(is_read_file("log_file", suffix))


def _tag_sql(suffix: str, bucket_lines: int) -> str:
    """Record rebuilding over ``{lines}``: every non-empty, non-separator line
    with log_file, home (the bucket in which its record starts), rec_start
    (position of the separator that opened its record; both null before a
    file's first separator), line_no, text (one trailing CR dropped) and
    is_header (the line follows a separator).

    Written as SQL so that the whole plan is handed to Spark in one call.
    """
    b = int(bucket_lines)
    return f"""
WITH x AS (
  SELECT log_file, line_no, text,
         (line_no - pmod(line_no, {b})) div {b} AS bucket,
         text = {_lit(SEPARATOR)} AS is_sep
  FROM (SELECT log_file, line_no,
               CASE WHEN endswith(line, char(13))
                    THEN substr(line, 1, length(line) - 1) ELSE line END AS text
        FROM {{lines}}
        WHERE NOT contains(log_file, '/') AND endswith(log_file, {_lit(suffix)}))
  WHERE text <> ''
),
-- Per bucket: its first separator, and the bucket in which the record starts that
-- is open before it. One row per bucket, so this is small for any input.
buckets AS (
  SELECT log_file, bucket, first_sep,
         max(CASE WHEN first_sep IS NOT NULL THEN bucket END) OVER (
           PARTITION BY log_file ORDER BY bucket
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_bucket
  FROM (SELECT log_file, bucket, min(CASE WHEN is_sep THEN line_no END) AS first_sep
        FROM x GROUP BY log_file, bucket)
),
homed AS (
  SELECT /*+ BROADCAST(s) */ x.log_file, x.line_no, x.text, x.is_sep,
         CASE WHEN x.line_no >= s.first_sep THEN x.bucket ELSE s.open_bucket END AS home
  FROM x LEFT JOIN buckets s ON x.log_file = s.log_file AND x.bucket = s.bucket
),
tagged AS (
  SELECT log_file, home, line_no, text, is_sep,
         max(CASE WHEN is_sep THEN line_no END) OVER (
           PARTITION BY log_file, home ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_start,
         coalesce(lag(is_sep) OVER (PARTITION BY log_file, home ORDER BY line_no), false)
           AS is_header
  FROM homed
)
SELECT log_file, home, rec_start, line_no, text, is_header FROM tagged WHERE NOT is_sep
"""


def _parse_sql(with_text: bool) -> str:
    """Parsing of tagged lines ``{tagged}`` into one row per record."""
    hp, cp, dp, kp = (_lit(HEADER_PATTERN), _lit(COUNT_PATTERN), _lit(DIGITS_PATTERN),
                      _lit(C.SUBJECT_KEY_PATTERN))
    text_agg = (", array_sort(collect_list(named_struct('line_no', line_no, 'text', text))) AS lines"
                if with_text else "")
    text_col = (", CASE WHEN reason IS NOT NULL THEN array_join(transform(lines, e -> e.text), "
                "char(10)) END AS record_text" if with_text else "")
    return f"""
-- Each line parsed on its own; get() gives null past the end of a short split.
WITH split_lines AS (
  SELECT log_file, home, rec_start, line_no, text, is_header,
         CASE WHEN NOT is_header THEN split(text, {_lit(chr(92) + "s+")}, 3) END AS parts
  FROM {{tagged}}
),
tokens AS (
  SELECT *, get(parts, 0) AS a, get(parts, 1) AS r, get(parts, 2) AS path,
         coalesce(size(parts) = 3 AND get(parts, 0) RLIKE {cp} AND get(parts, 1) RLIKE {cp},
                  false) AS well_formed
  FROM split_lines
),
per_line AS (
  SELECT log_file, home, rec_start, line_no, text,
         CASE WHEN is_header THEN named_struct(
           'ok', text RLIKE {hp},
           'hash', regexp_extract(text, {hp}, 1),
           'author', regexp_extract(text, {hp}, 2),
           'epoch', try_cast(regexp_extract(text, {hp}, 3) AS BIGINT),
           'subject', regexp_extract(text, {hp}, 4)) END AS header,
         NOT is_header AND (NOT well_formed
                            OR (NOT contains(a, '-') AND NOT r RLIKE {dp})) AS bad_numstat,
         well_formed AND NOT contains(a, '-')
           AND (try_cast(a AS INT) IS NULL OR try_cast(r AS INT) IS NULL) AS too_big,
         well_formed AND contains(a, '-') AS is_binary,
         CASE WHEN well_formed AND NOT contains(a, '-') THEN named_struct(
           'line_no', line_no, 'path', path, 'added', try_cast(a AS INT),
           'removed', try_cast(r AS INT)) END AS change
  FROM tokens
),
-- One row per record. Its lines are in one task already, so they are not shuffled again.
records AS (
  SELECT log_file, rec_start, min(line_no) AS first_line_no,
         get(collect_list(header), 0) AS h,
         bool_or(bad_numstat) AS bad_numstat, bool_or(too_big) AS too_big,
         count_if(is_binary) AS binary_dropped,
         array_sort(collect_list(change)) AS changes{text_agg}
  FROM per_line GROUP BY log_file, home, rec_start
)
SELECT log_file, rec_start, first_line_no,
       CASE WHEN rec_start IS NULL THEN {_lit(REASONS[0])}
            WHEN NOT coalesce(h.ok, false) THEN {_lit(REASONS[1])}
            WHEN bad_numstat THEN {_lit(REASONS[2])}
            WHEN too_big OR h.epoch IS NULL OR h.epoch > {MAX_EPOCH_SECONDS}
                 OR (h.subject RLIKE {kp}
                     AND try_cast(regexp_extract(h.subject, {kp}, 2) AS INT) IS NULL)
              THEN {_lit(REASONS[3])}
       END AS reason,
       h.hash AS hash,
       lower(h.author) AS author,
       CASE WHEN h.epoch <= {MAX_EPOCH_SECONDS} THEN timestamp_seconds(h.epoch) END AS time,
       CASE WHEN h.subject RLIKE {kp} THEN upper(regexp_extract(h.subject, {kp}, 1)) END
         AS project,
       CASE WHEN h.subject RLIKE {kp}
            THEN try_cast(regexp_extract(h.subject, {kp}, 2) AS INT) END AS story,
       CASE WHEN h.subject RLIKE {kp} THEN regexp_extract(h.subject, {kp}, 3)
            ELSE h.subject END AS message,
       transform(changes, c -> named_struct('path', c.path, 'added', c.added,
                                            'removed', c.removed)) AS files,
       CAST(binary_dropped AS BIGINT) AS binary_dropped,
       h.author AS raw_author, h.epoch AS epoch, h.subject AS subject{text_col}
FROM records
"""


def parsed_commit_records(lines: DataFrame, suffix: str = COMMIT_SUFFIX,
                          bucket_lines: int = DEFAULT_BUCKET_LINES,
                          with_text: bool = False) -> DataFrame:
    """Every record of the read commit-log files, parsed, valid or not.

    ``lines`` has log_file, line_no, line. One row per non-empty record:
    log_file, rec_start (position of the opening separator; null for text
    before a file's first separator), first_line_no (position of its first
    non-empty line), reason (null for a valid record), the commit columns,
    binary_dropped and, with ``with_text``, record_text (for an invalid
    record, its lines joined by a line feed; null for a valid one).
    """
    return parse_tagged_lines(tagged_lines(lines, suffix, bucket_lines), with_text)


def tagged_lines(lines: DataFrame, suffix: str = COMMIT_SUFFIX,
                 bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Non-empty lines of the read files with their record: log_file,
    home, rec_start, line_no, text and is_header."""
    return lines.sparkSession.sql(_tag_sql(suffix, bucket_lines),
                                  lines=lines.select("log_file", "line_no", "line"))


def parse_tagged_lines(tagged: DataFrame, with_text: bool = False) -> DataFrame:
    """Parse lines already assigned to records (log_file, home, rec_start,
    line_no, text, is_header) into one row per record, as ``parsed_commit_records``."""
    return tagged.sparkSession.sql(_parse_sql(with_text), tagged=tagged)


def quarantine_from_tagged(tagged: DataFrame) -> DataFrame:
    """Invalid records of tagged lines, with their text."""
    return (parse_tagged_lines(tagged, with_text=True)
            .where(F.col("reason").isNotNull())
            .select("log_file", "first_line_no", "record_text", "reason"))


COMMIT_COLUMNS = ("hash", "author", "time", "project", "story", "message", "files")
QUARANTINE_COLUMNS = ("log_file", "first_line_no", "record_text", "reason")


def _fail_on_invalid(parsed: DataFrame) -> DataFrame:
    # The check sits in a filter so that column pruning cannot remove it.
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid commit record in "), F.col("log_file"),
                               F.lit(" at line "), F.col("first_line_no").cast("string"),
                               F.lit(": "), F.col("reason")))))


def commits_with_origin(lines: DataFrame, strict: bool = False,
                        suffix: str = COMMIT_SUFFIX) -> DataFrame:
    """Valid commits with the file and header position they came from."""
    parsed = parsed_commit_records(lines, suffix)
    if strict:
        parsed = _fail_on_invalid(parsed)
    return (parsed.where(F.col("reason").isNull())
            .select(*COMMIT_COLUMNS, "log_file", "first_line_no"))


def ingest_commit_log(lines: DataFrame, strict: bool = False,
                      suffix: str = COMMIT_SUFFIX) -> DataFrame:
    """The typed commits table: one row per valid record, repeats kept.

    With ``strict`` the job fails on the first invalid record instead of
    leaving it to the quarantine.
    """
    return commits_with_origin(lines, strict, suffix).select(*COMMIT_COLUMNS)


def commit_record_quarantine(lines: DataFrame, suffix: str = COMMIT_SUFFIX) -> DataFrame:
    """Records that break the log grammar, with the first reason that applies."""
    return quarantine_from_tagged(tagged_lines(lines, suffix))


def ingest_file_summary(lines: DataFrame, suffix: str = COMMIT_SUFFIX) -> DataFrame:
    """Per read commit-log file: valid and invalid records, kept and binary lines, CRLF."""
    read = select_log_lines(lines, suffix)
    per_file = (parsed_commit_records(read, suffix)
                .groupBy("log_file")
                .agg(F.count_if(F.col("reason").isNull()).alias("records"),
                     F.count_if(F.col("reason").isNotNull()).alias("invalid"),
                     F.sum(F.when(F.col("reason").isNull(), F.size("files")).otherwise(0))
                     .cast("bigint").alias("changes"),
                     F.sum(F.when(F.col("reason").isNull(), F.col("binary_dropped"))
                           .otherwise(0)).cast("bigint").alias("binary_dropped")))
    crlf = (read.groupBy("log_file")
            .agg(F.bool_or(F.col("line").endswith("\r")).alias("crlf")))
    return (crlf.join(per_file, "log_file", "left")
            .select("log_file",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
                    F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
                    F.coalesce("binary_dropped", F.lit(0)).cast("bigint").alias("binary_dropped"),
                    "crlf"))


def file_changes(commits: DataFrame) -> DataFrame:
    """One row per text-file change, with its commit's fields and 1-based position."""
    return (commits
            .select("hash", "author", "time", "project", "story",
                    F.posexplode("files").alias("pos0", "change"))
            .select("hash", "author", "time", "project", "story",
                    (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("change.path").alias("path"),
                    F.col("change.added").alias("added"),
                    F.col("change.removed").alias("removed")))
