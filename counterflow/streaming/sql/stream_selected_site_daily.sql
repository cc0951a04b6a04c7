SELECT site_name, direction_out, reading_date, count(*) AS n_readings, sum(total) AS bikes
FROM readings JOIN site_counters USING (station_id) SEMI JOIN station_requests USING (site_name, direction_out)
WHERE ts IS NOT NULL GROUP BY ALL
