SELECT log_file, first_line_no, subject,
       CASE WHEN has_key THEN upper(regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 1)) END AS project,
       CASE WHEN has_key THEN TRY_CAST(regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 2) AS INTEGER) END AS story,
       CASE WHEN has_key THEN regexp_extract(subject, '^(?s)\s*([^-]+)-([0-9]+)(.*)$', 3) ELSE subject END AS message
FROM records WHERE reason IS NULL
