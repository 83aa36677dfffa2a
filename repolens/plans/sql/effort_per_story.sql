WITH copies AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.hash
           ORDER BY l.landed_at IS NULL, l.landed_at, c.log_file COLLATE "C", c.first_line_no) AS rk
  FROM commits_origin c LEFT JOIN landed_files l ON l.path = c.log_file),
gaps AS (
  SELECT author, coalesce(project || '-' || story, '-none-') AS story_id,
         epoch(time) - epoch(lag(time) OVER (PARTITION BY author ORDER BY time, hash COLLATE "C"))
           AS gap
  FROM copies WHERE rk = 1)
SELECT story_id, count(*) AS commits, count(DISTINCT author) AS authors,
       CAST(sum(CASE WHEN gap <= 7200 THEN gap ELSE 7200 END) AS BIGINT) AS seconds
FROM gaps GROUP BY story_id
