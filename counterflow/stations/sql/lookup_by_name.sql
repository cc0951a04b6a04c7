SELECT site_name, station_id, coalesce(bool_or(status = 'aktuell'), false) AS is_current,
    count(DISTINCT direction_out) AS n_directions
FROM entries
WHERE station_id IS NOT NULL AND site_name IN (SELECT site_name FROM station_requests)
GROUP BY ALL
