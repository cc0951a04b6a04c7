SELECT site_name, direction_out, len(ids) AS n_ids, ids::VARCHAR AS station_ids
FROM (
    SELECT site_name, direction_out,
        list_sort(list_distinct([first(station_id ORDER BY valid_from, objectid),
            last(station_id ORDER BY valid_from, objectid)])) AS ids
    FROM entries WHERE site_name IS NOT NULL AND valid_from IS NOT NULL GROUP BY ALL)
