WITH versions AS (
    SELECT station_id, ts, total, (0, row_no) AS turn, true AS was_known FROM readings
    UNION ALL
    SELECT station_id, ts, total, (1, message_id), received_at <= '2026-04-08 00:00:00' FROM messages
),
totals AS (
    SELECT station_id, ts, arg_max(total, turn) FILTER (was_known) AS was, arg_max(total, turn) AS now
    FROM versions WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT station_id, ts::DATE AS reading_date, count(was) AS n_then, coalesce(sum(was), 0) AS bikes_then,
    count(*) AS n_now, sum(now) AS bikes_now, count(*) FILTER (was <> now) AS n_restated
FROM totals GROUP BY ALL
