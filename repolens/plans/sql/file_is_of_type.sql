SELECT path,
       suffix(path, '.java') OR suffix(path, '.rb') OR suffix(path, '.js') OR suffix(path, '.htm')
         OR suffix(path, '.html') OR suffix(path, '.jsp') OR suffix(path, '.css') AS is_code
FROM changes
