SELECT site_name, direction_out, n_ids, station_ids FROM site_mapping
