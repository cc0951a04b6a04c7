WITH RECURSIVE links AS MATERIALIZED (SELECT station_id, neighbour_id FROM distances WHERE distance_m <= 150),
reached(station_id, origin) AS (
    SELECT station_id, station_id FROM places
    UNION
    SELECT neighbour_id, origin FROM reached JOIN links USING (station_id)
)
SELECT station_id, cluster_id, count(*) OVER members AS n_counters,
    avg(x) OVER members AS centre_x, avg(y) OVER members AS centre_y
FROM places JOIN (SELECT station_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (station_id)
WINDOW members AS (PARTITION BY cluster_id)
