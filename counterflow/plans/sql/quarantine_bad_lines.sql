SELECT response_id, line_no, line AS raw_line, reason,
    count(*) FILTER (reason IS NULL) OVER (PARTITION BY response_id) AS n_loaded
FROM count_records QUALIFY reason IS NOT NULL
