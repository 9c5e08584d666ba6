-- Every lookup with the public user record it finds, or NULLs.
WITH asked AS (SELECT lookup_id, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id FROM user_lookups)
SELECT a.lookup_id, u.id IS NOT NULL AS found, u.id, u.f_name AS name, u.f_age AS age, u.f_sex AS sex,
       CASE WHEN u.id IS NOT NULL THEN json_object('id', u.id, 'name', u.f_name, 'age', u.f_age, 'sex', u.f_sex)::VARCHAR END AS body
FROM asked a LEFT JOIN user_rows u ON a.id = u.id
