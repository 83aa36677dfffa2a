SELECT r.log_file, r.first_line_no,
       (SELECT string_agg(text, chr(10) ORDER BY line_no) FROM record_lines l
        WHERE l.log_file = r.log_file AND l.rec_start IS NOT DISTINCT FROM r.rec_start) AS record_text,
       r.reason
FROM records r WHERE r.reason IS NOT NULL
