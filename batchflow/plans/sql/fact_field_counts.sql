-- Fact lines per number of white-space fields.
WITH facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
)
SELECT len(f)::INTEGER AS nfields, count(*)::BIGINT AS lines FROM facts GROUP BY 1
