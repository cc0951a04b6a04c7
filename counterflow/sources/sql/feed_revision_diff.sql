WITH steps AS (
    SELECT response_id, lag(response_id) OVER (PARTITION BY url ORDER BY response_id) AS previous_response_id
    FROM valid_responses QUALIFY previous_response_id IS NOT NULL
),
last_lines AS (
    SELECT response_id AS version, station_id, ts, [bike_in, bike_out, foot_in, foot_out] AS counts, total
    FROM count_records WHERE ts IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY response_id, station_id, ts)
)
SELECT response_id, previous_response_id, station_id, ts,
    CASE WHEN was.total IS NULL THEN 'added' WHEN now.total IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    was.total AS old_total, now.total AS new_total
FROM (SELECT * FROM steps JOIN last_lines ON version = previous_response_id) was
FULL JOIN (SELECT * FROM steps JOIN last_lines ON version = response_id) now
    USING (response_id, previous_response_id, station_id, ts)
WHERE was.counts IS DISTINCT FROM now.counts
