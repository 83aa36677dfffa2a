WITH d AS (SELECT DISTINCT log_file, first_line_no, workspace FROM changes
           WHERE workspace IS NOT NULL)
SELECT x.workspace AS workspace_a, y.workspace AS workspace_b, count(*) AS commits
FROM d x JOIN d y ON x.log_file = y.log_file AND x.first_line_no = y.first_line_no
                  AND x.workspace < y.workspace
GROUP BY x.workspace, y.workspace
