SELECT request_no, site_name, direction_out,
    'Warning: no entry for ' || site_name || ' → ' || direction_out AS warning
FROM station_requests ANTI JOIN site_mapping USING (site_name, direction_out)
