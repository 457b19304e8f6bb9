SELECT device_name, id, song_id, song_name, "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_name ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM play_history
  WHERE device_name IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
