SELECT row_no, station_id, ts,
    coalesce(bike_in::DOUBLE, 0) AS bike_in, coalesce(bike_out::DOUBLE, 0) AS bike_out,
    coalesce(foot_in::DOUBLE, 0) AS foot_in, coalesce(foot_out::DOUBLE, 0) AS foot_out
FROM readings
