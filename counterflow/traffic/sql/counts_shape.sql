SELECT count(*) AS n_rows, 6 AS n_columns FROM readings JOIN selected_ids USING (station_id)
