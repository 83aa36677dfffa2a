SELECT hash, author, path, added, removed,
       project || '-' || CAST(story AS VARCHAR) AS story_id,
       workspace,
       suffix(path, '.java') OR suffix(path, '.rb') OR suffix(path, '.js') OR suffix(path, '.htm')
         OR suffix(path, '.html') OR suffix(path, '.jsp') OR suffix(path, '.css') AS is_code,
       CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       strftime(time, '%b') AS month_name
FROM changes
