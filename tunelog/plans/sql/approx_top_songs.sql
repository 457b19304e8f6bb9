-- Songs with at least 1/40 of the plays that have a song id, the 20 largest.
WITH counts AS (
  SELECT song_id, count(*) AS n FROM play_history WHERE song_id IS NOT NULL GROUP BY song_id),
total AS (SELECT count(*) AS n FROM play_history WHERE song_id IS NOT NULL)
SELECT song_id, CAST(c.n AS DOUBLE) AS plays_approx
FROM counts c, total t
WHERE c.n * 40 >= t.n
ORDER BY c.n DESC, song_id
LIMIT 20
