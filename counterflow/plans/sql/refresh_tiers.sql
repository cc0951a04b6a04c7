SELECT source_name, response_id, count(line_no) AS n_rows, count(DISTINCT station_id) AS n_counters,
    max(ts) AS last_ts, coalesce(sum(total), 0) AS sum_total
FROM active_sources LEFT JOIN refreshed_sources USING (source_name)
    LEFT JOIN count_records USING (response_id)
GROUP BY ALL
