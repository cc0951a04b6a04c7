SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_times
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY station_id ORDER BY ts) AS stretch_no
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 24 HOURS AS after_break
        FROM (SELECT DISTINCT station_id, ts FROM messages WHERE ts IS NOT NULL)))
GROUP BY station_id, stretch_no
