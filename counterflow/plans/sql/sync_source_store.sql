WITH answers AS (
    SELECT url, list(response_id ORDER BY response_id) AS given FROM feed_responses GROUP BY url
),
offers AS (
    SELECT run_no::INT AS run_no, source_name, tier, response_id AS offered_id,
        if(tier = 'dynamic', max(response_id) OVER so_far, min(response_id) OVER so_far) AS held_id
    FROM active_sources LEFT JOIN answers USING (url) CROSS JOIN range(1, 4) AS runs(run_no)
        LEFT JOIN valid_responses ON response_id = given[least(run_no, len(given))]
    WHERE run_no > 1 OR NOT ends_with(source_name, '_2024')
    WINDOW so_far AS (PARTITION BY source_name ORDER BY run_no)
),
steps AS (
    SELECT *, lag(held_id) OVER (PARTITION BY source_name ORDER BY run_no) AS earlier_id FROM offers
),
figures AS (
    SELECT response_id AS held_id, count(*) AS n_rows, sum(total) AS sum_total FROM count_records GROUP BY ALL
)
SELECT run_no, source_name,
    CASE WHEN tier = 'static' AND earlier_id IS NOT NULL THEN 'kept'
        WHEN offered.body = earlier.body THEN 'unchanged'
        WHEN offered_id IS NOT NULL THEN 'loaded'
        WHEN earlier_id IS NOT NULL THEN 'stale'
        ELSE 'missing' END AS outcome,
    coalesce(n_rows, 0) AS n_rows, coalesce(sum_total, 0) AS sum_total
FROM steps LEFT JOIN figures USING (held_id)
    LEFT JOIN feed_responses offered ON offered.response_id = offered_id
    LEFT JOIN feed_responses earlier ON earlier.response_id = earlier_id
