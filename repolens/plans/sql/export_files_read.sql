SELECT path, CASE WHEN suffix(path, '.commit') THEN '.commit' ELSE '.jira' END AS kind, landed_at
FROM landed_files
WHERE strpos(path, '/') = 0 AND (suffix(path, '.commit') OR suffix(path, '.jira'))
