-- The ten users found by most lookups, ties by smaller id.
WITH asked AS (SELECT CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id FROM user_lookups),
per_user AS (
  SELECT u.id, any_value(u.f_name) AS name, count(*)::BIGINT AS lookups
  FROM asked a JOIN user_rows u ON a.id = u.id GROUP BY u.id
)
SELECT rank::INTEGER AS rank, id, name, lookups FROM (
  SELECT row_number() OVER (ORDER BY lookups DESC, id ASC) AS rank, * FROM per_user
) WHERE rank <= 10
