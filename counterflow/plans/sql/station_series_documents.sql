SELECT station_id, reading_date, count(*) AS n_points,
    min(ts) AS first_ts, first(total ORDER BY ts, total) AS first_total,
    max(ts) AS last_ts, last(total ORDER BY ts, total) AS last_total, sum(total) AS sum_total
FROM readings WHERE ts IS NOT NULL GROUP BY ALL
