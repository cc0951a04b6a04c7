SELECT source_name, tier,
    CASE WHEN valid_id IS NULL THEN 'never_loaded'
        WHEN valid_id < (SELECT max(response_id) FROM feed_responses WHERE url = source.url) THEN 'failing'
        ELSE 'ok' END AS state,
    (SELECT served_at FROM feed_responses WHERE response_id = valid_id) AS last_valid_at,
    (SELECT max(ts) FROM count_records WHERE response_id = valid_id) AS newest_reading,
    (SELECT count(*) FROM feed_responses WHERE url = source.url AND (valid_id IS NULL OR response_id > valid_id))
        AS n_failures_since
FROM active_sources source
LEFT JOIN (SELECT url, max(response_id) AS valid_id FROM valid_responses GROUP BY url) USING (url)
