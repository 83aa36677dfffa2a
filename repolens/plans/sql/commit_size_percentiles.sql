WITH s AS (
  SELECT coalesce(project, '-none-') AS project,
         coalesce(list_sum(list_transform(files, lambda f: CAST(f.added AS BIGINT) + CAST(f.removed AS BIGINT))), 0) AS size
  FROM commits),
r AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY size) AS rn,
             count(*) OVER (PARTITION BY project) AS n FROM s)
SELECT project, count(*) AS commits,
       CAST(min(size) FILTER (WHERE rn * 100 >= 50 * n) AS BIGINT) AS p50,
       CAST(min(size) FILTER (WHERE rn * 100 >= 90 * n) AS BIGINT) AS p90,
       CAST(min(size) FILTER (WHERE rn * 100 >= 99 * n) AS BIGINT) AS p99,
       CAST(max(size) AS BIGINT) AS max
FROM r GROUP BY project
