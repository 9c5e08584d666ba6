-- Non-empty pair lines split on single spaces: x, y and the text after the
-- second separating space.
WITH split AS (
  SELECT path, "offset", value, CASE WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM pair_lines WHERE length(value) > 0
)
SELECT path, "offset", CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS x, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS y,
  CASE WHEN regexp_matches(value, '^[^ ]* [^ ]* ') THEN regexp_extract(value, '^[^ ]* [^ ]* ((?s).*)$', 1) END AS rest
FROM split
