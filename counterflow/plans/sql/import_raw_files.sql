WITH register AS (
    SELECT station_id FROM export_records WHERE objectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY export_id DESC, line_no DESC) = 1
)
SELECT source_name AS file_name, count(*) AS n_rows,
    count(*) FILTER (station_id IN (SELECT station_id FROM register)) AS n_registered, sum(total) AS bikes
FROM source_records GROUP BY ALL
