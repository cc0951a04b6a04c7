SELECT a.fk_zaehler AS device, a.objectid AS objectid_a, b.objectid AS objectid_b,
    a.station_id AS station_id_a, b.station_id AS station_id_b,
    greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to
FROM entries a JOIN entries b ON a.fk_zaehler = b.fk_zaehler AND a.objectid < b.objectid
WHERE a.station_id <> b.station_id AND a.valid_from IS NOT NULL AND b.valid_from IS NOT NULL
    AND overlap_from < least(a.valid_until, b.valid_until)
