WITH RECURSIVE traits AS (
    SELECT objectid,
        unnest(['id ' || station_id, 'code ' || nullif(stripped_code, ''), 'name ' || nullif(site_name, '')])
        AS trait
    FROM entries
),
reached(objectid, origin) AS (
    SELECT objectid, objectid FROM entries
    UNION
    SELECT b.objectid, origin FROM reached JOIN traits a USING (objectid) JOIN traits b ON a.trait = b.trait
)
SELECT objectid, station_id, group_id, count(*) OVER members AS n_entries,
    count(DISTINCT nullif(site_name, '')) OVER members AS n_names
FROM entries JOIN (SELECT objectid, min(origin) AS group_id FROM reached GROUP BY ALL) USING (objectid)
WINDOW members AS (PARTITION BY group_id)
