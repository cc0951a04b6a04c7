SELECT station_id, page_no, list({ts: ts, total: total} ORDER BY ts, total) AS points
FROM (
    SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY ts, total) + 999) // 1000 AS page_no
    FROM readings WHERE ts IS NOT NULL)
GROUP BY ALL
