SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_created,
       max("timestamp") AS last_created, count(*) FILTER (WHERE "value" IS NULL) AS null_values
FROM topic_messages
GROUP BY topic, "partition"
