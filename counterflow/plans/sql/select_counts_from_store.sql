SELECT row_no, station_id, ts, bike_in, bike_out, foot_in, foot_out FROM readings JOIN selected_ids USING (station_id)
