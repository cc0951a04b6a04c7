SELECT url, station_id, response_id, count(*) AS n_rows, max(ts) AS last_ts, sum(total) AS sum_total
FROM (SELECT url, max(response_id) AS response_id FROM valid_responses GROUP BY url)
JOIN count_records USING (response_id) GROUP BY ALL
