SELECT station_label, period_label, count(*) AS n_readings, count(DISTINCT station_id) AS n_counters,
    sum(total) AS bikes, sum(foot_total) AS pedestrians,
    CASE WHEN bikes + pedestrians > 0 THEN bikes / (bikes + pedestrians) END AS bike_share
FROM (
    SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period_label
    FROM (SELECT *, unnest([station_id::VARCHAR, 'all']) AS station_label FROM readings WHERE ts IS NOT NULL))
GROUP BY station_label, period_label
