-- Lines per distinct value.
WITH nums AS (SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines WHERE length(value) > 0)
SELECT n, count(*)::BIGINT AS cnt FROM nums GROUP BY n
