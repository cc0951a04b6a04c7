SELECT station_id, max(received_at) AS last_heard, max(ts) AS last_ts,
    last(total ORDER BY ts, message_id) FILTER (ts IS NOT NULL) AS last_total,
    last_heard < (SELECT max(received_at) FROM messages) - INTERVAL 48 HOURS AS is_silent
FROM messages GROUP BY station_id
