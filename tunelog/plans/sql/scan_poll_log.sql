SELECT poll_id, account_id, polled_at, landed_at, payload FROM poll_log
