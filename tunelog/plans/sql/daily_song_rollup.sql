-- One row per song and date; details from the earliest row, then lowest id.
SELECT song_id, day, month, year, device_name, device_type, url, artists_name, artists_id,
       album_name, album_picture, song_name, "timestamp", playing_type, weekday, hour, minute,
       times_played
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY song_id, day, month, year
                            ORDER BY "timestamp" ASC NULLS FIRST, id) AS rn,
         count(*) OVER (PARTITION BY song_id, day, month, year) AS times_played
  FROM play_history
  WHERE song_id IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL)
WHERE rn = 1
