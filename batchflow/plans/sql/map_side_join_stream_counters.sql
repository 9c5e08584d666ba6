-- The streamed lookup join's fact counters over the whole stream.
WITH facts AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f
  FROM fact_lines
)
SELECT 'facts_read' AS counter, (SELECT count(*) FROM facts)::BIGINT AS value
UNION ALL SELECT 'facts_rejected', (SELECT count(*) FROM facts WHERE len(f) <> 3)::BIGINT
UNION ALL SELECT 'rows_written', (SELECT count(*) FROM facts WHERE len(f) = 3)::BIGINT
