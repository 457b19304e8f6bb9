-- Width check of every enriched message against the history table's column limits.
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
FROM j),
s AS (
  SELECT *, ("timestamp" - "timestamp" % 1000) // 1000 AS secs FROM d),
e AS (
  SELECT *, CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END AS t
  FROM s),
enriched AS (
  SELECT "partition", "offset", device_name, device_type, url, artists_name, artists_id, album_name,
         album_picture, song_name, song_id, strftime(t, '%Y-%m-%d %H:%M:%S') AS "timestamp", playing_type,
         CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
         CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
         CAST(minute(t) AS INTEGER) AS minute
  FROM e),
checked AS (
  SELECT "partition", "offset",
    list_sort(list_filter([
      CASE WHEN NOT (playing_type IS NULL OR length(rtrim(playing_type, ' ')) <= 5) THEN 'playing_type' END,
      CASE WHEN NOT (song_id IS NULL OR length(rtrim(song_id, ' ')) <= 25) THEN 'song_id' END,
      CASE WHEN NOT ("timestamp" IS NULL OR length(rtrim("timestamp", ' ')) <= 50) THEN 'timestamp' END,
      CASE WHEN NOT (device_name IS NULL OR length(rtrim(device_name, ' ')) <= 100) THEN 'device_name' END,
      CASE WHEN NOT (device_type IS NULL OR length(rtrim(device_type, ' ')) <= 100) THEN 'device_type' END,
      CASE WHEN NOT (album_name IS NULL OR length(rtrim(album_name, ' ')) <= 100) THEN 'album_name' END,
      CASE WHEN NOT (song_name IS NULL OR length(rtrim(song_name, ' ')) <= 100) THEN 'song_name' END,
      CASE WHEN NOT (url IS NULL OR length(rtrim(url, ' ')) <= 200) THEN 'url' END,
      CASE WHEN NOT (album_picture IS NULL OR length(rtrim(album_picture, ' ')) <= 200) THEN 'album_picture' END
    ], lambda x: x IS NOT NULL)) AS failing
  FROM enriched)
SELECT "partition", "offset", len(failing) = 0 AS ok, failing FROM checked
