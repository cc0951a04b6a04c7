SELECT row_no, station_id, ts, total, median_total,
    median(abs(total - median_total)) OVER (PARTITION BY station_id, hour(ts), isodow(ts) > 5) AS deviation
FROM (
    SELECT *, median(total) OVER alike AS median_total FROM bike_readings
    WINDOW alike AS (PARTITION BY station_id, hour(ts), isodow(ts) > 5) QUALIFY count(*) OVER alike >= 10)
QUALIFY total > median_total + 10 * greatest(deviation, 1)
