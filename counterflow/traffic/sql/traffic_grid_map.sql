SELECT floor(ost / 500)::BIGINT * 500 AS cell_east, floor(nord / 500)::BIGINT * 500 AS cell_north,
    year(ts)::INT AS reading_year, count(DISTINCT station_id) AS n_counters,
    count(DISTINCT (station_id, reading_date)) AS n_counter_days, sum(total) AS bikes,
    bikes / n_counter_days AS mean_daily
FROM bike_readings WHERE ost IS NOT NULL AND nord IS NOT NULL AND NOT (ost = 0 AND nord = 0)
GROUP BY cell_east, cell_north, reading_year
