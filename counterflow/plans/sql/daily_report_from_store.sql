SELECT station_id, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts, sum(total) AS sum_total
FROM refreshed_sources JOIN count_records USING (response_id) JOIN selected_ids USING (station_id)
GROUP BY station_id
