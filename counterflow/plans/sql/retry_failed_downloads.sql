WITH answers AS (
    SELECT url, list({'id': response_id, 'status': http_status, 'size': strlen(body)} ORDER BY response_id) AS given
    FROM feed_responses GROUP BY url
),
tries AS (
    SELECT source_name, run_no::INT AS attempts, given[least(run_no, len(given))] AS answer,
        coalesce(answer['status'] < 400, false) AS landed
    FROM active_sources LEFT JOIN answers USING (url), range(1, 4) AS runs(run_no)
)
SELECT source_name, attempts, landed, answer.status AS last_status,
    CASE WHEN landed THEN answer.id END AS response_id, CASE WHEN landed THEN answer.size END AS n_bytes
FROM tries WHERE landed OR attempts = 3 QUALIFY attempts = min(attempts) OVER (PARTITION BY source_name)
