SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ts NULLS LAST, total) AS point_no, ts, total
FROM readings
