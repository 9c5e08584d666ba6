-- Groups of stored users with the same name, age and sex.
SELECT f_name, f_age, f_sex, count(*)::BIGINT AS copies, min(id) AS first_id, max(id) AS last_id,
       min(f_create_time) AS first_created, max(f_create_time) AS last_created
FROM user_rows GROUP BY f_name, f_age, f_sex HAVING count(*) > 1
