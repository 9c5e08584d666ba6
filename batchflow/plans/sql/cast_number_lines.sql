-- Every line with its 32-bit integer value, NULL where it is not one.
SELECT path, "offset", value, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n FROM number_lines
