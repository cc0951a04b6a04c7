SELECT abkuerzung AS site_code, lag(station_id) OVER site AS old_id, station_id AS new_id,
    lag(closing_mean) OVER site AS old_mean, opening_mean AS new_mean,
    CASE WHEN old_mean > 0 THEN new_mean / old_mean END AS ratio,
    (first_date - lag(last_date) OVER site)::INT AS days_between
FROM latest_entries JOIN (
    SELECT station_id, min(reading_date) AS first_date, max(reading_date) AS last_date,
        list_avg(list(day_total ORDER BY reading_date)[:14]) AS opening_mean,
        list_avg(list(day_total ORDER BY reading_date DESC)[:14]) AS closing_mean
    FROM day_totals GROUP BY ALL) USING (station_id)
WHERE abkuerzung IS NOT NULL
WINDOW site AS (PARTITION BY abkuerzung ORDER BY first_date, station_id)
QUALIFY old_id IS NOT NULL
