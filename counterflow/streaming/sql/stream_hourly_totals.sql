SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    count(*) FILTER (n_messages > 1) AS n_corrected, sum(last_total) AS bikes
FROM (
    SELECT station_id, ts, count(*) AS n_messages, arg_max(total, message_id) AS last_total
    FROM messages WHERE ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL
