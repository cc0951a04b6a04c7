SELECT station_id, pixel, count(*) AS n_points, min(total) AS min_total, max(total) AS max_total,
    min(ts) AS first_ts, first(total ORDER BY ts, total) AS first_total,
    max(ts) AS last_ts, last(total ORDER BY ts, total) AS last_total
FROM (
    SELECT station_id, ts, total,
        (2100 * date_diff('second', first_ts, ts) // (date_diff('second', first_ts, last_ts) + 1))::INT AS pixel
    FROM readings JOIN series_figures USING (station_id) WHERE ts IS NOT NULL)
GROUP BY ALL
