-- Per file, its ten largest distinct values.
WITH nums AS (SELECT DISTINCT path, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT path, rank::INTEGER AS rank, n FROM (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY n DESC) AS rank, n FROM nums
) WHERE rank <= 10
