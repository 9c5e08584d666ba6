-- The public form of every user as one JSON object.
SELECT id, json_object('id', id, 'name', f_name, 'age', f_age, 'sex', f_sex)::VARCHAR AS value FROM user_rows
