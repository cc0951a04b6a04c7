SELECT objectid, abkuerzung AS site_code, row_number() OVER site AS seq_no, station_id, valid_from, valid_to,
    date_diff('second', lag(valid_to) OVER site, valid_from) AS gap_seconds,
    coalesce(inbound <> outbound AND inbound = lag(outbound) OVER site AND outbound = lag(inbound) OVER site, false)
        AS direction_swapped
FROM entries WHERE valid_from IS NOT NULL AND abkuerzung IS NOT NULL
WINDOW site AS (PARTITION BY abkuerzung ORDER BY valid_from, objectid)
