SELECT year, month, day, device_type, count(*) AS plays, count(DISTINCT device_name) AS devices
FROM play_history
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day, device_type
