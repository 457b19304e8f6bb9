-- Each play once: the smallest id of the rows equal in all other columns, and their number.
SELECT min(id), * EXCLUDE (id), count(*) AS times_stored
FROM play_history
GROUP BY ALL
