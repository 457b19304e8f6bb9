-- Poll gates read with DuckDB's JSON functions: active answer, track, every required path present.
WITH p AS (
  SELECT *,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS v
  FROM poll_log),
g AS (
  SELECT *,
    v IS NOT NULL AND NOT (
      json_type(v) = 'NULL'
      OR (json_type(v) = 'BOOLEAN' AND NOT TRY_CAST(v AS BOOLEAN))
      OR (json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v AS DOUBLE) = 0)
      OR (json_type(v) = 'VARCHAR' AND v ->> '$' = '')
      OR (json_type(v) = 'OBJECT' AND len(json_keys(v)) = 0)
      OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)) AS active
  FROM p),
t AS (
  SELECT *,
    active AND json_type(v) = 'OBJECT' AND json_type(v, '$.currently_playing_type') = 'VARCHAR'
      AND v ->> '$.currently_playing_type' = 'track' AS track
  FROM g),
c AS (
  SELECT *,
    track
      AND json_type(v, '$.timestamp') IS NOT NULL
      AND json_type(v, '$.device.name') IS NOT NULL
      AND json_type(v, '$.device.type') IS NOT NULL
      AND json_type(v, '$.context.external_urls.web') IS NOT NULL
      AND json_type(v, '$.item.id') IS NOT NULL
      AND json_type(v, '$.item.name') IS NOT NULL
      AND json_type(v, '$.item.album.name') IS NOT NULL
      AND json_type(v, '$.item.album.images[0].url') IS NOT NULL
      AND json_type(v, '$.item.artists') = 'ARRAY'
      AND len(list_filter(json_extract(v, '$.item.artists[*]'),
                          lambda a: NOT coalesce(json_type(a) = 'OBJECT' AND json_type(a, '$.name') IS NOT NULL
                                                 AND json_type(a, '$.id') IS NOT NULL, false))) = 0 AS complete
  FROM t),
f AS (
  SELECT poll_id, account_id, polled_at, landed_at, payload, active, track, complete,
    CASE WHEN complete THEN v ->> '$.device.name' END AS device_name,
    CASE WHEN complete THEN v ->> '$.device.type' END AS device_type,
    CASE WHEN complete THEN v ->> '$.context.external_urls.web' END AS url,
    CASE WHEN complete THEN json_extract_string(v, '$.item.artists[*].name') END AS artists_name,
    CASE WHEN complete THEN json_extract_string(v, '$.item.artists[*].id') END AS artists_id,
    CASE WHEN complete THEN v ->> '$.item.album.name' END AS album_name,
    CASE WHEN complete THEN v ->> '$.item.album.images[0].url' END AS album_picture,
    CASE WHEN complete THEN v ->> '$.item.name' END AS song_name,
    CASE WHEN complete THEN v ->> '$.item.id' END AS song_id,
    CASE WHEN complete AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v ->> '$.timestamp' AS BIGINT) END AS "timestamp",
    CASE WHEN complete THEN 'track' END AS playing_type
  FROM c)
SELECT poll_id, account_id, polled_at, landed_at, payload FROM f WHERE active
