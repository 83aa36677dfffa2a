WITH x AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.hash
           ORDER BY l.landed_at IS NULL, l.landed_at, c.log_file COLLATE "C", c.first_line_no) AS rk
  FROM commits_origin c LEFT JOIN landed_files l ON l.path = c.log_file)
SELECT hash, author, time, project, story, message, files, log_file FROM x WHERE rk = 1
