-- Each row credits each distinct non-null artist id once; the name comes from the
-- id's first position in the crediting row with the lowest id.
WITH credits AS (
  SELECT h.id, h.year, h.month, h.day, a.artist_id,
         h.artists_name[list_position(h.artists_id, a.artist_id)] AS artist_name
  FROM play_history h,
       unnest(list_distinct(list_filter(h.artists_id, lambda x: x IS NOT NULL))) AS a(artist_id)
  WHERE h.year IS NOT NULL AND h.month IS NOT NULL AND h.day IS NOT NULL)
SELECT year, month, day, artist_id, first(artist_name ORDER BY id) AS artist_name, count(*) AS plays
FROM credits
GROUP BY year, month, day, artist_id
