-- The 100 largest distinct values.
WITH nums AS (SELECT DISTINCT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT rank::INTEGER AS rank, n FROM (SELECT row_number() OVER (ORDER BY n DESC) AS rank, n FROM nums)
WHERE rank <= 100
