SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN 'subfolder'
            WHEN suffix(lower(path), '.commit') OR suffix(lower(path), '.jira') THEN 'suffix_case'
            ELSE 'other_suffix' END AS reason,
       path IN (SELECT log_file FROM log_lines UNION SELECT export_file FROM tracker_items) AS has_content
FROM landed_files
WHERE NOT (strpos(path, '/') = 0 AND (suffix(path, '.commit') OR suffix(path, '.jira')))
