-- The ten songs that most often follow each song within thirty minutes on the same account.
WITH plays AS (
  SELECT DISTINCT account_id, v ->> '$.item.id' AS song_id, (v ->> '$.timestamp')::BIGINT AS ts
  FROM (SELECT account_id, payload::JSON AS v FROM poll_log WHERE payload IS NOT NULL AND json_valid(payload))
  WHERE json_type(v, '$.currently_playing_type') = 'VARCHAR' AND v ->> '$.currently_playing_type' = 'track'
    AND json_type(v, '$.item.id') = 'VARCHAR' AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')),
followed AS (
  SELECT song_id, ts,
         lead(song_id) OVER w AS next_song_id,
         lead(ts) OVER w AS next_ts
  FROM plays WINDOW w AS (PARTITION BY account_id ORDER BY ts, song_id)),
counted AS (
  SELECT song_id, next_song_id, count(*) AS times
  FROM followed WHERE next_song_id <> song_id AND next_ts - ts <= 1800000 GROUP BY ALL)
SELECT song_id, next_song_id, times,
       times / sum(times) OVER (PARTITION BY song_id) AS share,
       row_number() OVER (PARTITION BY song_id ORDER BY times DESC, next_song_id) AS rank
FROM counted QUALIFY rank <= 10
