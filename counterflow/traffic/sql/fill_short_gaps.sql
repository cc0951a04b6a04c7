SELECT *, false AS is_filled FROM hour_totals
UNION ALL
SELECT station_id, hour_start + to_hours(n), total + (next_total - total) * n / step, true
FROM range(1, 4) AS offsets(n), (
    SELECT *, lead(total) OVER counter AS next_total,
        date_diff('hour', hour_start, lead(hour_start) OVER counter) AS step
    FROM hour_totals WINDOW counter AS (PARTITION BY station_id ORDER BY hour_start))
WHERE n < step AND step <= 4
