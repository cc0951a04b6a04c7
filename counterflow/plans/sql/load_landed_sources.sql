SELECT source_name, line_no, station_id, ts, bike_in, bike_out, foot_in, foot_out FROM source_records
