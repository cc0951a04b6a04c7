SELECT station_id, count(*) AS n_messages, sum(n_deliveries - 1)::BIGINT AS n_redelivered,
    list(delay ORDER BY delay NULLS LAST)[ceil(0.5 * count(delay))::INT] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[ceil(0.95 * count(delay))::INT] AS p95_delay,
    max(delay) AS max_delay, count(*) FILTER (ts < newest) AS n_out_of_order,
    count(ts) FILTER (message_id > first_for_time) AS n_corrections
FROM (
    SELECT *, date_diff('second', ts, received_at) AS delay,
        max(ts) OVER (PARTITION BY station_id ORDER BY message_id) AS newest,
        min(message_id) OVER (PARTITION BY station_id, ts) AS first_for_time
    FROM messages)
GROUP BY station_id
