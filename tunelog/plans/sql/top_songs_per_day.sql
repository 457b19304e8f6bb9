SELECT year, month, day, song_id, plays, CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT year, month, day, song_id, plays,
         rank() OVER (PARTITION BY year, month, day ORDER BY plays DESC) AS rnk
  FROM (
    SELECT year, month, day, song_id, count(*) AS plays
    FROM play_history
    WHERE song_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    GROUP BY year, month, day, song_id))
WHERE rnk <= 10
