SELECT source_name, line_no, station_id, ts, year(ts)::INT AS reading_year, bike_in, bike_out, foot_in, foot_out
FROM source_records JOIN selected_ids USING (station_id)
