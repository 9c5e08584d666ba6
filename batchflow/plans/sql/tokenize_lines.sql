-- One row per token with its 1-based position in the line.
WITH split AS (
  SELECT path, "offset", CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS tokens
  FROM doc_lines
)
SELECT path, "offset", generate_subscripts(tokens, 1)::INTEGER AS pos, unnest(tokens) AS word
FROM split
