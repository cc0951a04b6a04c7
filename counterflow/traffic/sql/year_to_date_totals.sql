SELECT *, sum(day_total) OVER (PARTITION BY station_id, year(reading_date) ORDER BY reading_date) AS year_to_date,
    max(day_total) OVER (PARTITION BY station_id ORDER BY reading_date ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
        AS best_before,
    coalesce(day_total > best_before, false) AS is_record
FROM day_totals
