-- Non-empty integer lines routed to n mod 3, taken non-negative.
WITH nums AS (SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT (((n % 3) + 3) % 3)::INTEGER AS bucket, n FROM nums
