SELECT workspace, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(DISTINCT (log_file, first_line_no)) AS commits,
       CAST(sum(added) AS BIGINT) AS added, CAST(sum(removed) AS BIGINT) AS removed
FROM changes WHERE workspace IS NOT NULL GROUP BY ALL
