SELECT row_no, station_id, ts, bike_in, bike_out, foot_in, foot_out, total FROM readings WHERE station_id = 10000
