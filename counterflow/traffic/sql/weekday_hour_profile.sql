SELECT *, CASE WHEN sum(mean_total) OVER counter > 0 THEN mean_total / sum(mean_total) OVER counter END AS week_share
FROM (
    SELECT station_id, isodow(hour_start)::INT AS weekday_no, hour(hour_start)::INT AS hour_of_day,
        count(*) AS n_hours, avg(total) AS mean_total
    FROM hour_totals GROUP BY ALL)
WINDOW counter AS (PARTITION BY station_id)
