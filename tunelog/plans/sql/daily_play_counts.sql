SELECT song_id, day, month, year, count(song_id) AS times_played
FROM play_history
GROUP BY song_id, day, month, year
