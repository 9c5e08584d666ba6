-- Keys with two or more different names.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
), valid AS (SELECT path, "offset", f[1] AS key, f[2] AS name FROM names WHERE len(f) = 2)
SELECT key, list_sort(list(DISTINCT name)) AS names,
       arg_max(name, path || chr(1) || lpad("offset"::VARCHAR, 20, '0')) AS winner,
       min(name) AS smallest
FROM valid GROUP BY key HAVING count(DISTINCT name) > 1
