SELECT site_name, direction_out, date_trunc('month', now.reading_date)::DATE AS month_start, count(*) AS n_days,
    sum(now.bikes) AS bikes, sum(was.bikes) AS bikes_before,
    CASE WHEN sum(was.bikes) > 0 THEN sum(now.bikes) / sum(was.bikes) END AS ratio
FROM site_days now JOIN site_days was USING (site_name, direction_out)
WHERE was.reading_date = now.reading_date - 364 GROUP BY ALL
