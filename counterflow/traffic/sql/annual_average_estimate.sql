WITH days AS (
    SELECT *, year(reading_date)::INT AS reading_year, count(*) OVER one_year AS n_days,
        avg(day_total) OVER one_year AS observed_mean, n_days >= 240 AND observed_mean > 0 AS is_reference
    FROM day_totals WINDOW one_year AS (PARTITION BY station_id, year(reading_date))
),
factors AS (SELECT reading_date, avg(day_total / observed_mean) AS factor FROM days WHERE is_reference GROUP BY ALL)
SELECT station_id, reading_year, n_days, observed_mean, is_reference,
    CASE WHEN sum(factor) > 0 THEN sum(day_total) FILTER (factor IS NOT NULL) / sum(factor) END AS annual_average
FROM days LEFT JOIN factors USING (reading_date) GROUP BY ALL
