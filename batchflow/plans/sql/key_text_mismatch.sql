-- Fact keys matching no name key as text but one as an integer.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
), facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
),
name_keys AS (SELECT DISTINCT f[1] AS key FROM names WHERE len(f) = 2),
per_key AS (SELECT f[1] AS key, count(*)::BIGINT AS facts FROM facts WHERE len(f) = 3 GROUP BY f[1])
SELECT key, CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') THEN TRY_CAST(key AS INTEGER) END AS int_key, facts FROM per_key
WHERE key NOT IN (SELECT key FROM name_keys)
  AND (CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') THEN TRY_CAST(key AS INTEGER) END) IN (SELECT CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') THEN TRY_CAST(key AS INTEGER) END FROM name_keys WHERE (CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') THEN TRY_CAST(key AS INTEGER) END) IS NOT NULL)
