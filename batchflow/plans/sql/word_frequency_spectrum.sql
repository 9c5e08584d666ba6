-- How many distinct tokens occur exactly cnt times.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM doc_lines
), counts AS (
  SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word
)
SELECT cnt, count(*)::BIGINT AS words FROM counts GROUP BY cnt
