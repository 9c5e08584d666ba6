-- Per x, its y values ascending.
WITH split AS (
  SELECT CASE WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM pair_lines WHERE length(value) > 0
), parsed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS x, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS y FROM split
)
SELECT x, list_sort(list(y)) AS ys, count(*)::BIGINT AS lines FROM parsed GROUP BY x
