-- Accepted requests numbered in arrival order after the largest stored id.
WITH parsed AS (
  SELECT request_id, received_at,
    CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS body
  FROM user_requests
), decoded AS (
  SELECT request_id, received_at, body,
    body IS NULL AS malformed,
    json_type(body, '$.age') AS age_type,
    json_extract_string(body, '$.age') AS age_text,
    json_type(body, '$.name') AS name_type,
    json_type(body, '$.sex') AS sex_type,
    json_extract_string(body, '$.name') AS name_text,
    json_extract_string(body, '$.sex') AS sex_text
  FROM parsed
), checked AS (
  SELECT *,
    CASE
      WHEN age_type IS NULL OR age_type = 'NULL' THEN 0
      WHEN age_type IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN TRY_CAST(age_text AS INTEGER)
      WHEN age_type = 'VARCHAR' AND regexp_full_match(age_text, '-?[0-9]+') THEN TRY_CAST(age_text AS INTEGER)
    END AS age_value
  FROM decoded
), classified AS (
  SELECT request_id, received_at,
    CASE
      WHEN malformed THEN 'malformed'
      WHEN len(list_filter(json_keys(body), lambda k: k NOT IN ('id', 'name', 'age', 'sex'))) > 0 THEN 'unknown key'
      WHEN age_value IS NULL THEN 'bad age'
      WHEN name_type IS NULL OR name_type = 'NULL' THEN 'null name'
      WHEN sex_type IS NULL OR sex_type = 'NULL' THEN 'null sex'
      WHEN length(name_text) > 30 OR length(sex_text) > 11 THEN 'too long'
    END AS error,
    name_text, age_value, sex_text
  FROM checked
), ingested AS (
  SELECT request_id, received_at,
    CASE WHEN coalesce(error NOT IN ('malformed', 'unknown key', 'bad age'), true) THEN name_text END AS name,
    CASE WHEN coalesce(error NOT IN ('malformed', 'unknown key', 'bad age'), true) THEN age_value END AS age,
    CASE WHEN coalesce(error NOT IN ('malformed', 'unknown key', 'bad age'), true) THEN sex_text END AS sex,
    error
  FROM classified
)
SELECT ((SELECT greatest(6, coalesce(max(id) + 1, 6)) FROM user_rows) + row_number() OVER (ORDER BY received_at, request_id) - 1)::BIGINT AS id,
       request_id, name, age, sex
FROM ingested WHERE error IS NULL
