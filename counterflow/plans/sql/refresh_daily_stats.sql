SELECT station_id, reading_date, count(*) AS n_readings, sum(total) AS sum_total, max(total) AS max_total,
    CASE count(*) FILTER (file_name = 'counts_2026') WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS refresh_result
FROM readings WHERE ts IS NOT NULL GROUP BY ALL
