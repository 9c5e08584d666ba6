-- Rows, smallest and largest value per bucket under both routings.
WITH nums AS (SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0),
routed AS (
  SELECT 'hash' AS scheme, ((n & 2147483647) % 3)::INTEGER AS bucket, n FROM nums
  UNION ALL
  SELECT 'modulo', (((n % 3) + 3) % 3)::INTEGER, n FROM nums
)
SELECT scheme, bucket, count(*)::BIGINT AS rows, min(n) AS min_n, max(n) AS max_n
FROM routed GROUP BY scheme, bucket
