SELECT log_file, first_line_no, raw_author, lower(raw_author) AS author
FROM records WHERE reason IS NULL
