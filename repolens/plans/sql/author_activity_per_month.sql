SELECT author, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(*) AS commits, CAST(sum(len(files)) AS BIGINT) AS changes,
       CAST(sum(coalesce(list_sum(list_transform(files, lambda f: CAST(f.added AS BIGINT))), 0)) AS BIGINT) AS added,
       CAST(sum(coalesce(list_sum(list_transform(files, lambda f: CAST(f.removed AS BIGINT))), 0)) AS BIGINT) AS removed
FROM commits GROUP BY ALL
