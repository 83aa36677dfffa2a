SELECT CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour,
       count(*) AS commits
FROM commits GROUP BY ALL
