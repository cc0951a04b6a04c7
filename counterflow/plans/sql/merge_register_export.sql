WITH stored AS (SELECT objectid, station_id, site_name, direction_out, von, bis, korrekturfaktor, status FROM entries),
exported AS (
    SELECT objectid, station_id, site_name, direction_out, von, bis, korrekturfaktor, status
    FROM export_records WHERE objectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY export_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS merge_result FROM stored ANTI JOIN exported USING (objectid)
UNION ALL
SELECT *,
    CASE WHEN objectid NOT IN (SELECT objectid FROM stored) THEN 'inserted'
        WHEN objectid IN (SELECT objectid FROM (FROM stored INTERSECT FROM exported)) THEN 'unchanged'
        ELSE 'updated' END
FROM exported
