SELECT station_id, ts, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
    count(DISTINCT [bike_in, bike_out, foot_in, foot_out]) AS n_versions,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    month(ts) = 10 AND month(ts + INTERVAL 7 DAYS) = 11 AND isodow(ts) = 7 AND hour(ts) = 2 AS clock_change
FROM readings WHERE ts IS NOT NULL GROUP BY station_id, ts HAVING n_rows > 1
