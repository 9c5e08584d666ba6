-- Per integer key: its name and matched fact count.
WITH facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
), inames AS (
  SELECT path, "offset", value, key,
         key IS NOT NULL AND len(tf) = 2 AS valid,
         CASE WHEN key IS NOT NULL AND len(tf) = 2 THEN tf[2] END AS name
  FROM (
    SELECT path, "offset", value, CASE WHEN regexp_full_match((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1], '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1] AS INTEGER) END AS key, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN [''] WHEN regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS tf
    FROM name_lines WHERE length(value) > 0
  )
), ifacts AS (
  SELECT path, "offset", value, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS key, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM facts WHERE len(f) = 3
),
names_one AS (SELECT key, min(name) AS name FROM inames WHERE valid GROUP BY key)
SELECT ifacts.key, any_value(n.name) AS name, count(*)::BIGINT AS facts
FROM ifacts JOIN names_one n ON ifacts.key = n.key GROUP BY ifacts.key
