-- Every stored row with its rule violations.
WITH dup AS (SELECT id FROM user_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT id, f_name, f_sex, list_filter([
    CASE WHEN id IS NULL THEN 'null id' END,
    CASE WHEN f_name IS NULL THEN 'null f_name' END,
    CASE WHEN f_age IS NULL THEN 'null f_age' END,
    CASE WHEN f_sex IS NULL THEN 'null f_sex' END,
    CASE WHEN f_create_time IS NULL THEN 'null f_create_time' END,
    CASE WHEN f_modify_time IS NULL THEN 'null f_modify_time' END,
    CASE WHEN length(f_name) > 30 THEN 'f_name too long' END,
    CASE WHEN length(f_sex) > 11 THEN 'f_sex too long' END,
    CASE WHEN id IN (SELECT id FROM dup) THEN 'duplicate id' END
  ], lambda v: v IS NOT NULL) AS violations
FROM user_rows
