SELECT station_id, coalesce(registered.n, 0) AS n_entries, coalesce(n_points, 0) AS n_readings,
    coalesce(series_figures.n_untimed, 0) AS n_untimed, coalesce(outside.n, 0) AS n_outside,
    CASE WHEN n_entries = 0 THEN 'unregistered' WHEN n_readings = 0 THEN 'no_readings'
        WHEN n_outside > 0 THEN 'outside_period' ELSE 'ok' END AS verdict
FROM (SELECT station_id, count(*) AS n FROM entries WHERE station_id IS NOT NULL GROUP BY ALL) registered
FULL JOIN series_figures USING (station_id)
LEFT JOIN (
    SELECT station_id, count(ts) AS n
    FROM readings
    ANTI JOIN entries ON readings.station_id = entries.station_id AND ts >= valid_from AND ts < valid_until
    GROUP BY ALL) outside USING (station_id)
