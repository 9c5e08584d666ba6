-- Name lines by shape in the KEY<TAB>NAME format.
WITH names AS (
  SELECT path, "offset", value, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t, '\t+$', ''), chr(9)) END AS f
  FROM (SELECT path, "offset", value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM name_lines)
)
SELECT CASE WHEN len(f) = 2 THEN 'valid'
            WHEN t = '' THEN 'empty'
            WHEN len(f) = 1 THEN 'one field'
            ELSE 'extra fields' END AS shape,
       count(*)::BIGINT AS lines
FROM (SELECT f, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM names) GROUP BY 1
