-- Non-empty integer lines routed to hash bucket (n AND 0x7FFFFFFF) mod 3.
WITH nums AS (SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT ((n & 2147483647) % 3)::INTEGER AS bucket, n FROM nums
