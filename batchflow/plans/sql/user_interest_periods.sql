-- Runs of a user's lookups in which none comes more than a day after the one before.
WITH found AS (
  SELECT u.id, l.requested_at AS asked_at, l.lookup_id
  FROM user_lookups l JOIN user_rows u
    ON u.id = CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END
), marked AS (
  SELECT *, coalesce(asked_at - lag(asked_at) OVER one > INTERVAL 24 HOURS, false) AS starts
  FROM found WINDOW one AS (PARTITION BY id ORDER BY asked_at, lookup_id)
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY asked_at, lookup_id) AS period FROM marked
)
SELECT id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*)::BIGINT AS lookups
FROM numbered GROUP BY id, period
