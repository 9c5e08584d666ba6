-- Requested id texts that found no user.
WITH asked AS (SELECT id_text, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id FROM user_lookups)
SELECT id_text, count(*)::BIGINT AS lookups, any_value(id IS NOT NULL) AS numeric
FROM asked WHERE id IS NULL OR id NOT IN (SELECT id FROM user_rows)
GROUP BY id_text
