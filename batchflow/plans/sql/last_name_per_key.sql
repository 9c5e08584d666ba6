-- The key-to-name lookup, last valid line winning.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
), lookup AS (
  SELECT key, name, lines FROM (
    SELECT f[1] AS key, f[2] AS name,
           row_number() OVER (PARTITION BY f[1] ORDER BY path DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY f[1]) AS lines
    FROM names WHERE len(f) = 2
  ) WHERE rn = 1
)
SELECT key, name, lines::BIGINT AS lines FROM lookup
