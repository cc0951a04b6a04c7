SELECT station_id, reading_date, first(ts ORDER BY volume DESC, ts) AS peak_start, max(volume) AS peak_total,
    sum(total) AS day_total, CASE WHEN day_total > 0 THEN peak_total / day_total END AS peak_share
FROM (
    SELECT *, sum(total) OVER (PARTITION BY station_id, reading_date ORDER BY ts
        RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS volume
    FROM bike_readings)
GROUP BY station_id, reading_date
