-- The name comes from a row with a name, the one with the lowest id.
SELECT song_id,
       first(song_name ORDER BY song_name IS NULL, id) AS song_name,
       count(*) AS plays,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                           THEN year * 10000 + month * 100 + day END) AS days,
       min("timestamp") AS first_played,
       max("timestamp") AS last_played
FROM play_history
WHERE song_id IS NOT NULL
GROUP BY song_id
