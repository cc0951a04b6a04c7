SELECT row_no, station_id, ts, bike_in, bike_out, total FROM readings
