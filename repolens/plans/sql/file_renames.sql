WITH forms AS (
  SELECT time, path,
         CASE WHEN regexp_matches(path, '^(?s)((?:.*/)?)\{(.*?) => (.*?)\}((?:/.*)?)$')
              THEN '^(?s)((?:.*/)?)\{(.*?) => (.*?)\}((?:/.*)?)$'
              WHEN regexp_matches(path, '^(?s)(.*)\{(.*?) => (.*?)\}(.*)$') THEN 'loose' END AS form
  FROM changes WHERE strpos(path, ' => ') > 0),
parts AS (
  SELECT time, path, form,
         CASE WHEN form = 'loose'
              THEN regexp_extract(path, '^(?s)(.*)\{(.*?) => (.*?)\}(.*)$', ['p', 'a', 'b', 's'])
              ELSE regexp_extract(path, '^(?s)((?:.*/)?)\{(.*?) => (.*?)\}((?:/.*)?)$',
                                  ['p', 'a', 'b', 's']) END AS x
  FROM forms),
r AS (
  SELECT time,
         CASE WHEN form IS NULL THEN split_part(path, ' => ', 1)
              ELSE replace(x.p || x.a || x.s, '//', '/') END AS old_path,
         CASE WHEN form IS NULL THEN substr(path, strpos(path, ' => ') + 4)
              ELSE replace(x.p || x.b || x.s, '//', '/') END AS new_path
  FROM parts)
SELECT old_path, new_path, count(*) AS changes, min(time) AS first_time, max(time) AS last_time
FROM r GROUP BY old_path, new_path
