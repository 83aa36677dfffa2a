SELECT hash, time, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       strftime(time, '%b') AS month_name
FROM commits
