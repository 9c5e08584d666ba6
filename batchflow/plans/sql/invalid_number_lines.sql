-- Non-empty lines that are not a 32-bit integer.
SELECT path, "offset", value FROM number_lines
WHERE length(value) > 0 AND (CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END) IS NULL
