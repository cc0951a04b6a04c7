SELECT message_id, station_id, ts, total, usual_total
FROM (SELECT *, hour(ts) AS hour_of_day FROM messages WHERE coalesce(bike_in, bike_out) IS NOT NULL)
JOIN (
    SELECT station_id, hour(ts) AS hour_of_day, median(total) AS usual_total
    FROM bike_readings GROUP BY ALL HAVING count(*) >= 10) USING (station_id, hour_of_day)
WHERE total > 3 * usual_total + 10
