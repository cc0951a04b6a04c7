WITH fetched AS (
    SELECT * FROM tier_entries LEFT JOIN (
        SELECT * FROM feed_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY url)) USING (url)
),
landed AS (SELECT source_name, arg_min(body, tier) AS content FROM fetched WHERE http_status < 400 GROUP BY ALL)
SELECT entry_no,
    if(strlen(source_name) > 251 OR regexp_matches(source_name, '[/\x00]'), sha256(source_name), source_name)
        || '.csv' AS file_name,
    CASE WHEN http_status < 400 THEN 'landed' WHEN http_status >= 400 THEN 'http_error'
        ELSE 'no_response' END AS outcome,
    http_status, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM fetched LEFT JOIN landed USING (source_name)
