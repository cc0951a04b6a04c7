SELECT DISTINCT site_name, direction_out, station_id
FROM entries JOIN station_requests USING (site_name, direction_out)
WHERE status = 'aktuell' AND station_id IS NOT NULL
