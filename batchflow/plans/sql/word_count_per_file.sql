-- Token counts per document file.
WITH toks AS (
  SELECT path, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM doc_lines
)
SELECT path, word, count(*)::BIGINT AS cnt FROM toks GROUP BY path, word
