SELECT message_id, station_id, ts, total,
    CASE WHEN ts IS NULL THEN 'no_time' WHEN ts > received_at THEN 'future' ELSE 'accepted' END AS outcome
FROM messages
