-- The earliest row of each group by time text (missing text first), then lowest id.
SELECT device_name, device_type, url, artists_name, artists_id, album_name, album_picture,
       song_name, song_id, "timestamp", playing_type, year, month, day, weekday, hour, minute
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id, day, month, year
                               ORDER BY "timestamp" ASC NULLS FIRST, id) AS rn
  FROM play_history)
WHERE rn = 1
