WITH versions AS (
    SELECT 1 AS run_no, arg_max(response_id, turn) AS response_id
    FROM refresh_turns JOIN valid_responses USING (response_id) WHERE turn < 3 GROUP BY source_name
    UNION ALL
    SELECT 2, response_id FROM refreshed_sources
), points AS (
    SELECT station_id, total, count(*) FILTER (run_no = 1) AS n_before, count(*) FILTER (run_no = 2) AS n_after
    FROM versions JOIN count_records USING (response_id) JOIN selected_ids USING (station_id)
    GROUP BY station_id, ts, total
)
SELECT station_id, CASE WHEN bool_and(n_before = n_after) THEN 'unchanged' ELSE 'written' END AS outcome,
    sum(n_after)::BIGINT AS n_points, sum(n_after * total) AS sum_total
FROM points GROUP BY station_id HAVING n_points > 0
