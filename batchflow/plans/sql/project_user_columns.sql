-- The stored table under public names.
SELECT id, f_name AS name, f_age AS age, f_sex AS sex FROM user_rows
