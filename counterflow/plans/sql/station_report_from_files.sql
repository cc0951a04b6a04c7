SELECT station_id, 'Station ' || station_id AS label, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(total) AS sum_total
FROM source_records
WHERE station_id IN (SELECT station_id FROM export_records JOIN station_requests USING (site_name, direction_out))
GROUP BY station_id
