SELECT report_prefix, station_id, row_number() OVER (PARTITION BY report_prefix ORDER BY first_row_no) AS position,
    n_points, sum_total
FROM (SELECT DISTINCT report_prefix, station_id
    FROM station_requests JOIN site_counters USING (site_name, direction_out))
JOIN series_figures USING (station_id)
