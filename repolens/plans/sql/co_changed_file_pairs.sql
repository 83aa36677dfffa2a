WITH d AS (SELECT DISTINCT log_file, first_line_no, path FROM changes)
SELECT x.path AS file_a, y.path AS file_b, count(*) AS commits
FROM d x JOIN d y ON x.log_file = y.log_file AND x.first_line_no = y.first_line_no
                  AND x.path < y.path
GROUP BY x.path, y.path HAVING count(*) >= 5
