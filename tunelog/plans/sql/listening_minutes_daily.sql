-- Minutes listened and songs heard per account and UTC date: one minute per poll that finds a track playing.
WITH p AS (
  SELECT account_id, poll_id, polled_at, payload::JSON AS v
  FROM poll_log
  WHERE payload IS NOT NULL AND json_valid(payload))
SELECT account_id,
       polled_at::DATE AS listen_date,
       count(DISTINCT poll_id) AS minutes,
       count(DISTINCT CASE WHEN json_type(v, '$.item.id') = 'VARCHAR' THEN v ->> '$.item.id' END) AS songs
FROM p
WHERE json_type(v, '$.currently_playing_type') = 'VARCHAR' AND v ->> '$.currently_playing_type' = 'track'
  AND json_type(v, '$.is_playing') = 'BOOLEAN' AND v ->> '$.is_playing' = 'true'
GROUP BY ALL
