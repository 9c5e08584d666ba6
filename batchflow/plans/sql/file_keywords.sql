-- Per file: its ten best words by count times rarity.
WITH toks AS (
  SELECT path, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM doc_lines
), counts AS (
  SELECT path, word, count(*)::BIGINT AS cnt FROM toks WHERE word <> '' GROUP BY path, word
), holding AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (
  SELECT path, word, cnt, round(cnt * ln((SELECT count(DISTINCT path) FROM doc_lines) / d), 6) AS score
  FROM counts JOIN holding USING (word) WHERE d < (SELECT count(DISTINCT path) FROM doc_lines)
)
SELECT path, rank::INTEGER AS rank, word, cnt, score
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 10
