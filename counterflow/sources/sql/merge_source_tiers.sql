SELECT source_name,
    row_number() OVER (ORDER BY closed.entry_no NULLS LAST, active.entry_no) - 1 AS source_ordinal,
    active.tier, active.url, CASE WHEN active.tier = 'dynamic' THEN closed.url END AS replaced_url
FROM active_sources active
LEFT JOIN (SELECT * FROM source_manifest WHERE tier = 'static') closed USING (source_name)
