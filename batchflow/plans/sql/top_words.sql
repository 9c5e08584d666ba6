-- The 100 most frequent tokens, ties by binary word order.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM doc_lines
), counts AS (
  SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word
)
SELECT rank::INTEGER AS rank, word, cnt FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, word ASC) AS rank, word, cnt FROM counts
) WHERE rank <= 100
