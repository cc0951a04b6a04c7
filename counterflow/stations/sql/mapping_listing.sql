SELECT row_number() OVER (ORDER BY site_name, direction_out) AS position, * FROM site_mapping
