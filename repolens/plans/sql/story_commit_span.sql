SELECT project || '-' || CAST(story AS VARCHAR) AS story_id, count(*) AS commits,
       count(DISTINCT author) AS authors, min(time) AS first_time, max(time) AS last_time,
       CAST(epoch(max(time)) - epoch(min(time)) AS BIGINT) AS span_seconds
FROM commits WHERE project IS NOT NULL GROUP BY ALL
