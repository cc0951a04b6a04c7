SELECT response_id, url,
    CASE WHEN http_status >= 400 THEN 'http_error'
        WHEN count(count_headers.response_id) = 0 THEN 'empty'
        WHEN missing_columns IS NOT NULL THEN 'missing_column'
        WHEN count(reason) > 0 THEN 'bad_records' ELSE 'valid' END AS verdict,
    missing_columns,
    CASE WHEN verdict IN ('bad_records', 'valid') THEN count(line_no) END AS n_records,
    CASE WHEN verdict IN ('bad_records', 'valid') THEN count(reason) END AS n_bad,
    CASE WHEN verdict = 'bad_records' THEN min(line_no) FILTER (reason IS NOT NULL) END AS first_bad_line
FROM feed_responses LEFT JOIN count_headers USING (response_id) LEFT JOIN count_records USING (response_id)
GROUP BY response_id, url, http_status, missing_columns
