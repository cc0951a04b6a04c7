SELECT station_id, year(hour_start)::INT AS reading_year, count(*) AS n_hours, max(total) AS top_total,
    list(hour_start ORDER BY total DESC, hour_start)[30] AS design_hour_start,
    list(total ORDER BY total DESC)[30] AS design_total,
    CASE WHEN sum(total) > 0 THEN design_total / (sum(total) / count(DISTINCT hour_start::DATE)) END AS design_share
FROM hour_totals GROUP BY station_id, reading_year HAVING n_hours >= 30
