SELECT request_no, report_prefix, line FROM station_requests JOIN site_mapping USING (site_name, direction_out)
