SELECT request_no, site_name, direction_out, n_ids, station_ids
FROM station_requests JOIN site_mapping USING (site_name, direction_out)
