-- Valid fact lines by which join finds a name for them.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
), facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
), inames AS (
  SELECT path, "offset", value, key,
         key IS NOT NULL AND len(tf) = 2 AS valid,
         CASE WHEN key IS NOT NULL AND len(tf) = 2 THEN tf[2] END AS name
  FROM (
    SELECT path, "offset", value, CASE WHEN regexp_full_match((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1], '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1] AS INTEGER) END AS key, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN [''] WHEN regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS tf
    FROM name_lines WHERE length(value) > 0
  )
),
text_keys AS (SELECT DISTINCT f[1] AS key FROM names WHERE len(f) = 2),
int_keys AS (SELECT DISTINCT key FROM inames WHERE valid),
marked AS (
  SELECT f[1] IN (SELECT key FROM text_keys) AS text_match,
         coalesce((CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IN (SELECT key FROM int_keys), false) AS int_match
  FROM facts WHERE len(f) = 3
)
SELECT CASE WHEN text_match AND int_match THEN 'both' WHEN text_match THEN 'text key only'
            WHEN int_match THEN 'integer key only' ELSE 'neither' END AS outcome,
       count(*)::BIGINT AS facts
FROM marked GROUP BY 1
