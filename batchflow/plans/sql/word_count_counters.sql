-- The word count job's counters: all input lines and distinct tokens.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM doc_lines
)
SELECT 'input_lines' AS counter, (SELECT count(*) FROM doc_lines)::BIGINT AS value
UNION ALL
SELECT 'distinct_words', (SELECT count(DISTINCT word) FROM toks)::BIGINT
