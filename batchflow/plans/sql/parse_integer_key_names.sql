-- Non-empty name lines in the integer-key format.
WITH inames AS (
  SELECT path, "offset", value, key,
         key IS NOT NULL AND len(tf) = 2 AS valid,
         CASE WHEN key IS NOT NULL AND len(tf) = 2 THEN tf[2] END AS name
  FROM (
    SELECT path, "offset", value, CASE WHEN regexp_full_match((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1], '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END)[1] AS INTEGER) END AS key, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN [''] WHEN regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS tf
    FROM name_lines WHERE length(value) > 0
  )
)
SELECT path, "offset", key, valid, name FROM inames
