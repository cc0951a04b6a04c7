SELECT file_name, station_id, count(*) AS approx_rows,
    sum(count(*)) OVER (PARTITION BY file_name)::BIGINT AS n_file_rows
FROM readings GROUP BY file_name, station_id QUALIFY approx_rows * 50 >= n_file_rows
