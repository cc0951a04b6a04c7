SELECT station_id, CASE WHEN in_index THEN 2 ELSE 1 END AS written_in_run, in_index, count(*) AS n_points,
    max(ts) AS last_ts, sum(total) AS sum_total
FROM (SELECT *, station_id IN (SELECT station_id FROM selected_ids) AS in_index FROM readings)
WHERE in_index OR file_name <> 'counts_2026' GROUP BY ALL
