SELECT coalesce(year(ts)::VARCHAR, 'unknown') AS year_label, file_name, count(*) AS n_rows,
    count(DISTINCT station_id) AS n_counters, sum(total) AS bikes, sum(foot_total) AS pedestrians
FROM readings GROUP BY ALL
