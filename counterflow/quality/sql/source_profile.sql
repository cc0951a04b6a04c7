SELECT file_name, column_name, count(*) AS n_rows,
    count(*) - count(cell) AS n_null, count(cell) - count(present) AS n_nan,
    count(*) FILTER (present < 0) AS n_negative, count(*) FILTER (present = 0) AS n_zero,
    min(present) AS min_value, max(present) AS max_value, avg(present) AS mean_value
FROM (
    SELECT *, CASE WHEN NOT isnan(cell) THEN cell::DOUBLE END AS present
    FROM (
        SELECT file_name, unnest(['velo_in', 'velo_out', 'fuss_in', 'fuss_out']) AS column_name,
            unnest([velo_in, velo_out, fuss_in, fuss_out]) AS cell
        FROM counter_readings))
GROUP BY ALL
