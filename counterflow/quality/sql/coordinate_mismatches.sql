SELECT station_id, ost, nord, sqrt((ost - x) * (ost - x) + (nord - y) * (nord - y)) AS distance_m,
    count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings JOIN places USING (station_id) WHERE distance_m > 50 GROUP BY ALL
