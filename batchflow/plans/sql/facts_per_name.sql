-- Per fact key text: its name (or NULL) and valid fact count.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
), facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
), lookup AS (
  SELECT key, name, lines FROM (
    SELECT f[1] AS key, f[2] AS name,
           row_number() OVER (PARTITION BY f[1] ORDER BY path DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY f[1]) AS lines
    FROM names WHERE len(f) = 2
  ) WHERE rn = 1
)
SELECT f[1] AS key, any_value(l.name) AS name, count(*)::BIGINT AS facts
FROM facts LEFT JOIN lookup l ON facts.f[1] = l.key
WHERE len(f) = 3
GROUP BY f[1]
