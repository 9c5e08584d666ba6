-- Every name line trimmed and split on TAB.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
)
SELECT path, "offset", len(f) = 2 AS valid,
       CASE WHEN len(f) = 2 THEN f[1] END AS key,
       CASE WHEN len(f) = 2 THEN f[2] END AS name
FROM names
