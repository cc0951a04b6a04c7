WITH archived AS (
    SELECT station_id, ts, arg_max([bike_in, bike_out, foot_in, foot_out], row_no) AS was
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL
),
live AS (
    SELECT fk_standort AS station_id, datum AS ts,
        arg_max([CASE WHEN NOT isnan(n) THEN n END FOR n IN [velo_in, velo_out, fuss_in, fuss_out]], message_id) AS now
    FROM live_readings WHERE datum IS NOT NULL GROUP BY ALL
)
SELECT station_id, ts, counts[1] AS bike_in, counts[2] AS bike_out, counts[3] AS foot_in, counts[4] AS foot_out,
    CASE WHEN now IS NULL THEN 'kept' WHEN was IS NULL THEN 'inserted'
        WHEN was IS NOT DISTINCT FROM now THEN 'unchanged' ELSE 'updated' END AS merge_result
FROM (SELECT *, coalesce(now, was) AS counts FROM archived FULL JOIN live USING (station_id, ts))
