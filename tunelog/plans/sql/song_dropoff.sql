-- Polls and listeners per minute of each song, from polls that find the song playing.
WITH p AS (
  SELECT account_id, poll_id, payload::JSON AS v
  FROM poll_log
  WHERE payload IS NOT NULL AND json_valid(payload))
SELECT v ->> '$.item.id' AS song_id,
       (v ->> '$.progress_ms')::BIGINT // 60000 AS song_minute,
       count(DISTINCT poll_id) AS polls,
       count(DISTINCT account_id) AS listeners
FROM p
WHERE json_type(v, '$.currently_playing_type') = 'VARCHAR' AND v ->> '$.currently_playing_type' = 'track'
  AND json_type(v, '$.is_playing') = 'BOOLEAN' AND v ->> '$.is_playing' = 'true'
  AND json_type(v, '$.item.id') = 'VARCHAR'
  AND json_type(v, '$.progress_ms') IN ('BIGINT', 'UBIGINT') AND (v ->> '$.progress_ms')::BIGINT >= 0
GROUP BY ALL
