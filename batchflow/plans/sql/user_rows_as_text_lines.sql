-- Every stored row as one TAB-separated line.
SELECT id, concat_ws(chr(9), coalesce(id::VARCHAR, 'null'), coalesce(f_name, 'null'), coalesce(f_age::VARCHAR, 'null'),
    coalesce(f_sex, 'null'), coalesce(strftime(f_create_time, '%Y-%m-%d %H:%M:%S'), 'null'),
    coalesce(strftime(f_modify_time, '%Y-%m-%d %H:%M:%S'), 'null')) AS line
FROM user_rows
