-- All values in one ascending order.
WITH nums AS (SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT row_number() OVER (ORDER BY n) AS pos, n FROM nums
