WITH reporting AS (SELECT DISTINCT reading_date, station_id FROM readings WHERE ts IS NOT NULL),
in_service AS (
    SELECT DISTINCT reading_date, station_id
    FROM (SELECT DISTINCT reading_date, reading_date + INTERVAL 12 HOURS AS noon FROM reporting)
    JOIN entries ON noon >= valid_from AND noon < valid_until AND station_id IS NOT NULL
)
SELECT reading_date, count(in_service.station_id) AS n_in_service, count(reporting.station_id) AS n_reporting,
    count(*) FILTER (reporting.station_id IS NULL) AS n_silent,
    count(*) FILTER (in_service.station_id IS NULL) AS n_unexpected
FROM reporting FULL JOIN in_service USING (reading_date, station_id) GROUP BY ALL
