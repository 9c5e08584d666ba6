-- Lookups per day, found and not found.
WITH asked AS (
  SELECT CAST(requested_at AS DATE) AS day, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS id FROM user_lookups
), marked AS (
  SELECT day, id IS NOT NULL AND id IN (SELECT id FROM user_rows) AS found FROM asked
)
SELECT day, count(*)::BIGINT AS lookups, count(*) FILTER (WHERE found)::BIGINT AS found,
       count(*) FILTER (WHERE NOT found)::BIGINT AS not_found
FROM marked GROUP BY day
