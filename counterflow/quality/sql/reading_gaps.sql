WITH steps AS (
    SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_from, ts AS gap_to,
        date_diff('second', gap_from, gap_to) AS gap_seconds
    FROM (SELECT DISTINCT station_id, ts FROM readings WHERE ts IS NOT NULL) QUALIFY gap_from IS NOT NULL
)
SELECT * FROM steps JOIN (
    SELECT station_id, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_step_seconds
    FROM steps GROUP BY ALL) USING (station_id)
WHERE gap_seconds > greatest(2 * usual_step_seconds, 3600)
