SELECT station_id, min(ts) AS run_from, max(ts) AS run_to, count(*) AS n_readings, total,
    CASE WHEN total = 0 THEN 'zero' ELSE 'constant' END AS run_kind
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
        - row_number() OVER (PARTITION BY station_id, total ORDER BY ts) AS island
    FROM (SELECT * FROM bike_readings QUALIFY row_no = max(row_no) OVER (PARTITION BY station_id, ts)))
GROUP BY station_id, total, island HAVING n_readings >= 4 AND run_to >= run_from + INTERVAL 24 HOURS
