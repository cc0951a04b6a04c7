WITH RECURSIVE traits AS (
    SELECT objectid,
        unnest(['id ' || station_id, 'code ' || nullif(stripped_code, ''), 'name ' || nullif(site_name, '')])
        AS trait
    FROM entries
),
reached(objectid) AS (
    SELECT objectid FROM entries JOIN station_requests USING (site_name, direction_out)
    UNION
    SELECT b.objectid FROM reached JOIN traits a USING (objectid) JOIN traits b ON a.trait = b.trait
)
SELECT objectid, abkuerzung AS site_code, station_id, site_name, direction_out,
    CASE WHEN EXISTS (FROM station_requests asked WHERE asked.site_name = e.site_name AND asked.direction_out = inbound)
            THEN 'swapped'
        WHEN site_name IN (SELECT site_name FROM station_requests) THEN 'other_direction'
        ELSE 'other_name' END AS reason
FROM entries e ANTI JOIN selected_ids USING (station_id)
WHERE station_id IS NOT NULL AND objectid IN (FROM reached)
