SELECT year, month, day, url, count(*) AS plays, count(DISTINCT song_id) AS songs
FROM play_history
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day, url
