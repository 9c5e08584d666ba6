-- Per fact file: lines, lines without three fields, empty lines.
WITH facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
)
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(f) <> 3)::BIGINT AS rejected,
       count(*) FILTER (WHERE value = '')::BIGINT AS empty
FROM facts GROUP BY path
