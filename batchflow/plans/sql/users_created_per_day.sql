-- Users created and modified per day, and users existing by then.
WITH days AS (
  SELECT CAST(f_create_time AS DATE) AS day, 1 AS c, 0 AS m FROM user_rows
  UNION ALL
  SELECT CAST(f_modify_time AS DATE), 0, 1 FROM user_rows WHERE f_modify_time > f_create_time
), per_day AS (
  SELECT day, sum(c)::BIGINT AS created, sum(m)::BIGINT AS modified FROM days GROUP BY day
)
SELECT day, created, modified, (sum(created) OVER (ORDER BY day))::BIGINT AS total_users FROM per_day
