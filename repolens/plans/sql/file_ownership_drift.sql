WITH counts AS (
  SELECT path, year(time) AS y, quarter(time) AS q, author, count(*) AS n
  FROM changes GROUP BY ALL),
tops AS (
  SELECT path, y, q, author FROM counts
  QUALIFY row_number() OVER (PARTITION BY path, y, q ORDER BY n DESC, author COLLATE "C") = 1)
SELECT path AS file, CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter,
       author AS top_author, lag(author) OVER w AS previous_author,
       coalesce(lag(author) OVER w <> author, false) AS changed
FROM tops WINDOW w AS (PARTITION BY path ORDER BY y, q)
