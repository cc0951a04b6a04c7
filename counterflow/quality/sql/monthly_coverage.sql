WITH used AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start
    FROM readings WHERE ts IS NOT NULL AND coalesce(bike_in, bike_out, foot_in, foot_out) IS NOT NULL
),
months AS (
    SELECT station_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM used GROUP BY station_id
)
SELECT station_id, month_start, count(ts) AS n_readings, count(DISTINCT reading_date) AS n_days,
    count(DISTINCT date_trunc('hour', ts)) AS n_hours, n_days / day(last_day(month_start)) AS day_coverage
FROM months LEFT JOIN used USING (station_id, month_start) GROUP BY station_id, month_start
