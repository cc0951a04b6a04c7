SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY bikes / n_days DESC, site_name)::INT AS position,
    site_name, bikes, n_days, bikes / n_days AS mean_daily
FROM (
    SELECT date_trunc('month', reading_date)::DATE AS month_start, site_name, sum(day_total) AS bikes,
        count(DISTINCT reading_date) AS n_days
    FROM day_totals JOIN (SELECT DISTINCT site_name, station_id FROM site_counters) USING (station_id) GROUP BY ALL)
QUALIFY position <= 10
