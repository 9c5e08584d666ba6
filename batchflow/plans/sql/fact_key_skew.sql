-- The 20 keys with most valid facts, with their share.
WITH facts AS (
  SELECT path, "offset", value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS f FROM fact_lines
), per_key AS (
  SELECT f[1] AS key, count(*)::BIGINT AS facts FROM facts WHERE len(f) = 3 GROUP BY f[1]
)
SELECT rank::INTEGER AS rank, key, facts, share FROM (
  SELECT row_number() OVER (ORDER BY facts DESC, key ASC) AS rank, key, facts,
         facts / (SELECT sum(facts) FROM per_key)::DOUBLE AS share
  FROM per_key
) WHERE rank <= 20
