WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM play_history)
SELECT id, "timestamp", year, month, day, weekday, hour, minute
FROM parsed
WHERE CASE
        WHEN "timestamp" IS NULL THEN
          year IS NOT NULL OR month IS NOT NULL OR day IS NOT NULL OR weekday IS NOT NULL
          OR hour IS NOT NULL OR minute IS NOT NULL
        ELSE
          t IS NULL
          OR year IS DISTINCT FROM year(t) OR month IS DISTINCT FROM month(t)
          OR day IS DISTINCT FROM day(t) OR weekday IS DISTINCT FROM dayofweek(t) + 1
          OR hour IS DISTINCT FROM hour(t) OR minute IS DISTINCT FROM minute(t)
      END
