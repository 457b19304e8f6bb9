-- Message values read as UTF-8 JSON objects; a field of the wrong JSON type is NULL.
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN "value" IS NOT NULL AND octet_length("value") > 0 THEN decode("value") END AS txt
  FROM topic_messages),
j AS (
  SELECT "partition", "offset", txt,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
              THEN txt::JSON END AS v
  FROM m),
d AS (
SELECT "partition", "offset",
  CASE WHEN json_type(v, '$.device_name') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.device_name' END AS device_name,
  CASE WHEN json_type(v, '$.device_type') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.device_type' END AS device_type,
  CASE WHEN json_type(v, '$.url') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.url' END AS url,
  CASE WHEN json_type(v, '$.artists_name') = 'ARRAY'
        AND len(list_filter(json_type(v, '$.artists_name[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0
       THEN json_extract_string(v, '$.artists_name[*]') END AS artists_name,
  CASE WHEN json_type(v, '$.artists_id') = 'ARRAY'
        AND len(list_filter(json_type(v, '$.artists_id[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0
       THEN json_extract_string(v, '$.artists_id[*]') END AS artists_id,
  CASE WHEN json_type(v, '$.album_name') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.album_name' END AS album_name,
  CASE WHEN json_type(v, '$.album_picture') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.album_picture' END AS album_picture,
  CASE WHEN json_type(v, '$.song_name') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.song_name' END AS song_name,
  CASE WHEN json_type(v, '$.song_id') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.song_id' END AS song_id,
  CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v ->> '$.timestamp' AS BIGINT) END AS "timestamp",
  CASE WHEN json_type(v, '$.playing_type') NOT IN ('OBJECT', 'ARRAY') THEN v ->> '$.playing_type' END AS playing_type
FROM j)
SELECT * FROM d
