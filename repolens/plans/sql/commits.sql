-- Shared definitions for the reference SQL (DuckDB): the commits table and its
-- flattened changes, rebuilt from log_lines by a running maximum over each file.
read_lines AS (
  SELECT log_file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM log_lines
  WHERE strpos(log_file, '/') = 0 AND suffix(log_file, '.commit')
),
tagged_lines AS (
  SELECT log_file, line_no, text,
         max(CASE WHEN text = '=====' THEN line_no END)
           OVER (PARTITION BY log_file ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_start
  FROM read_lines
  WHERE text <> ''
),
record_lines AS (
  SELECT log_file, rec_start, line_no, text,
         row_number() OVER (PARTITION BY log_file, rec_start ORDER BY line_no) AS k
  FROM tagged_lines
  WHERE text <> '====='
),
record_heads AS (
  SELECT log_file, rec_start, line_no AS first_line_no, text AS header,
         regexp_matches(text, '^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)$') AS header_ok,
         regexp_extract(text, '^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)$', 1) AS hash,
         regexp_extract(text, '^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)$', 2) AS raw_author,
         TRY_CAST(regexp_extract(text, '^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)$', 3) AS BIGINT) AS epoch,
         regexp_extract(text, '^(?s)([0-9a-z]+);(.*);([0-9]+);(.*)$', 4) AS subject
  FROM record_lines WHERE k = 1
),
numstat AS (
  SELECT log_file, rec_start, line_no, k,
         regexp_matches(text, '^(?s)([0-9-]+)\s+([0-9-]+)\s+(.*)$') AS ok,
         regexp_extract(text, '^(?s)([0-9-]+)\s+([0-9-]+)\s+(.*)$', 1) AS a,
         regexp_extract(text, '^(?s)([0-9-]+)\s+([0-9-]+)\s+(.*)$', 2) AS r,
         regexp_extract(text, '^(?s)([0-9-]+)\s+([0-9-]+)\s+(.*)$', 3) AS path
  FROM record_lines WHERE k > 1
),
record_bodies AS (
  SELECT log_file, rec_start,
         bool_or(NOT ok OR (strpos(a, '-') = 0 AND NOT regexp_matches(r, '^[0-9]+$'))) AS bad_numstat,
         bool_or(ok AND strpos(a, '-') = 0
                 AND (TRY_CAST(a AS INTEGER) IS NULL OR TRY_CAST(r AS INTEGER) IS NULL)) AS oor,
         list({'path': path, 'added': TRY_CAST(a AS INTEGER), 'removed': TRY_CAST(r AS INTEGER)}
              ORDER BY line_no) FILTER (WHERE strpos(a, '-') = 0) AS files,
         count(*) FILTER (WHERE strpos(a, '-') > 0) AS binary_dropped
  FROM numstat GROUP BY log_file, rec_start
),
records AS (
  SELECT h.*, coalesce(b.bad_numstat, false) AS bad_numstat, coalesce(b.oor, false) AS oor,
         coalesce(b.files, []) AS files, coalesce(b.binary_dropped, 0) AS binary_dropped,
         regexp_matches(h.subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$') AS has_key,
         CASE
           WHEN h.rec_start IS NULL THEN 'text_before_separator'
           WHEN NOT h.header_ok THEN 'bad_header'
           WHEN coalesce(b.bad_numstat, false) THEN 'bad_numstat'
           WHEN coalesce(b.oor, false) OR h.epoch IS NULL OR h.epoch > 9223372036854
                OR (regexp_matches(h.subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$')
                    AND TRY_CAST(regexp_extract(h.subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 2) AS INTEGER) IS NULL)
             THEN 'number_out_of_range'
         END AS reason
  FROM record_heads h LEFT JOIN record_bodies b USING (log_file, rec_start)
),
commits_origin AS (
  SELECT hash, lower(raw_author) AS author, make_timestamp(epoch * 1000000) AS time,
         CASE WHEN has_key THEN upper(regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 1)) END AS project,
         CASE WHEN has_key THEN TRY_CAST(regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 2) AS INTEGER) END AS story,
         CASE WHEN has_key THEN regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 3) ELSE subject END AS message,
         files, log_file, first_line_no
  FROM records WHERE reason IS NULL
),
commits AS (
  SELECT hash, author, time, project, story, message, files FROM commits_origin
),
changes_raw AS (
  SELECT hash, author, time, project, story, log_file, first_line_no,
         unnest(files) AS c, unnest(range(1, len(files) + 1)) AS pos
  FROM commits_origin
),
changes AS (
  SELECT hash, author, time, project, story, log_file, first_line_no,
         CAST(pos AS INTEGER) AS pos,
         c.path AS path, c.added AS added, c.removed AS removed,
         CASE WHEN strpos(substr(c.path, 2), '/') > 0
              THEN translate(substr(c.path, 1, strpos(substr(c.path, 2), '/')), '/"', '')
         END AS workspace
  FROM changes_raw
)
