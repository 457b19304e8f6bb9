-- Listening sessions per device: plays without a pause of more than thirty minutes.
WITH plays AS (
  SELECT device_name, song_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS played
  FROM play_history
  WHERE device_name IS NOT NULL AND regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d')),
marked AS (
  SELECT *, coalesce(played - lag(played) OVER w > INTERVAL 30 MINUTE, false)::INT AS opens
  FROM plays WHERE played IS NOT NULL
  WINDOW w AS (PARTITION BY device_name ORDER BY played)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY device_name ORDER BY played) AS session
  FROM marked)
SELECT device_name,
       strftime(min(played), '%Y-%m-%d %H:%M:%S') AS started,
       strftime(max(played), '%Y-%m-%d %H:%M:%S') AS ended,
       date_diff('second', min(played), max(played)) AS length_seconds,
       count(*) AS plays,
       count(DISTINCT song_id) AS songs
FROM numbered
GROUP BY device_name, session
