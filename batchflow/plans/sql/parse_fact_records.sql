-- Every fact line split on runs of white space.
WITH facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
)
SELECT path, "offset", value, len(f)::INTEGER AS nfields, len(f) = 3 AS valid,
       CASE WHEN len(f) = 3 THEN f[1] END AS key,
       CASE WHEN len(f) = 3 THEN f[2] END AS f1,
       CASE WHEN len(f) = 3 THEN f[3] END AS f2
FROM facts
