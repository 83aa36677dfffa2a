SELECT f.log_file,
       coalesce(s.records, 0) AS records, coalesce(s.invalid, 0) AS invalid,
       coalesce(s.changes, 0) AS changes, coalesce(s.binary_dropped, 0) AS binary_dropped,
       f.crlf
FROM (SELECT log_file, bool_or(suffix(line, chr(13))) AS crlf FROM log_lines
      WHERE strpos(log_file, '/') = 0 AND suffix(log_file, '.commit') GROUP BY log_file) f
LEFT JOIN (SELECT log_file,
                  count(*) FILTER (WHERE reason IS NULL) AS records,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
                  CAST(sum(CASE WHEN reason IS NULL THEN len(files) ELSE 0 END) AS BIGINT) AS changes,
                  CAST(sum(CASE WHEN reason IS NULL THEN binary_dropped ELSE 0 END) AS BIGINT) AS binary_dropped
           FROM records GROUP BY log_file) s USING (log_file)
