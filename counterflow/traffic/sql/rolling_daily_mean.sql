SELECT *, avg(day_total) OVER one_week AS mean_7, count(*) OVER one_week AS n_days_7,
    avg(day_total) OVER four_weeks AS mean_28, count(*) OVER four_weeks AS n_days_28
FROM day_totals
WINDOW one_week AS (PARTITION BY station_id ORDER BY reading_date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY station_id ORDER BY reading_date RANGE INTERVAL 27 DAYS PRECEDING)
