SELECT a.station_id AS station_id_a, b.station_id AS station_id_b, distance_m, count(*) AS n_days,
    CASE WHEN count(DISTINCT a.day_total) > 1 AND count(DISTINCT b.day_total) > 1
        THEN corr(a.day_total, b.day_total) END AS correlation
FROM distances
JOIN day_totals a USING (station_id)
JOIN day_totals b ON b.station_id = neighbour_id AND b.reading_date = a.reading_date
WHERE distance_m <= 2000 AND distances.station_id < neighbour_id
GROUP BY ALL HAVING n_days >= 10
