-- Messages whose value is not a complete, well-typed play record, with the first reason.
WITH m AS (
  SELECT "partition", "offset", "value",
         CASE WHEN "value" IS NOT NULL AND octet_length("value") > 0 THEN decode("value") END AS txt
  FROM topic_messages),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS v
  FROM m),
r AS (
  SELECT "partition", "offset",
    CASE
      WHEN txt IS NULL THEN 'empty'
      WHEN NOT json_valid(txt) THEN 'malformed'
      WHEN v IS NULL THEN 'not_object'
      WHEN coalesce((json_type(v, '$.device_name') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.device_type') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.url') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.artists_name') NOT IN ('NULL') AND (json_type(v, '$.artists_name') <> 'ARRAY'
         OR len(list_filter(json_type(v, '$.artists_name[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) > 0)), false)
      OR coalesce((json_type(v, '$.artists_id') NOT IN ('NULL') AND (json_type(v, '$.artists_id') <> 'ARRAY'
         OR len(list_filter(json_type(v, '$.artists_id[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) > 0)), false)
      OR coalesce((json_type(v, '$.album_name') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.album_picture') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.song_name') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.song_id') IN ('OBJECT', 'ARRAY')), false)
      OR coalesce((json_type(v, '$.timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')), false)
      OR coalesce((json_type(v, '$.playing_type') IN ('OBJECT', 'ARRAY')), false)
      THEN 'mistyped'
    END AS reason
  FROM j)
SELECT "partition", "offset", reason FROM r WHERE reason IS NOT NULL
