-- Pairs of words that share more lines than by chance, and one in a thousand at least.
WITH held AS (
  SELECT n, unnest(list_distinct(list_filter(string_split_regex(value, '[ \t\n\x0B\f\r]+'), lambda w: w <> ''))) AS word
  FROM (SELECT row_number() OVER () AS n, value FROM doc_lines)
), total AS (SELECT count(DISTINCT n)::HUGEINT AS lines FROM held),
singles AS (SELECT word, count(*)::BIGINT AS lines FROM held GROUP BY word),
often AS (SELECT * FROM singles WHERE lines * 1000 >= (SELECT lines FROM total)),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS lines
  FROM held a JOIN held b ON a.n = b.n AND a.word < b.word
  WHERE a.word IN (SELECT word FROM often) AND b.word IN (SELECT word FROM often)
  GROUP BY a.word, b.word
)
SELECT word_a, word_b, p.lines, a.lines AS lines_a, b.lines AS lines_b,
       (p.lines * t.lines)::DOUBLE / (a.lines::HUGEINT * b.lines)::DOUBLE AS lift
FROM pairs p JOIN singles a ON a.word = word_a JOIN singles b ON b.word = word_b CROSS JOIN total t
WHERE p.lines * 1000 >= t.lines AND p.lines * t.lines > a.lines::HUGEINT * b.lines
