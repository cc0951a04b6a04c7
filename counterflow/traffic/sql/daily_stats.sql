SELECT station_id, reading_date, count(*) AS n_readings,
    count(*) FILTER (bike_in IS NULL AND bike_out IS NULL) AS n_blank,
    sum(total) AS sum_total, min(total) AS min_total, max(total) AS max_total, avg(total) AS mean_total
FROM readings WHERE ts IS NOT NULL GROUP BY ALL
