SELECT weekday, hour, count(*) AS plays, count(DISTINCT song_id) AS songs
FROM play_history
WHERE weekday IS NOT NULL AND hour IS NOT NULL
GROUP BY weekday, hour
