SELECT station_id, row_number() OVER (ORDER BY station_id) AS position FROM selected_ids
