WITH kept AS (
    SELECT station_id, ts, list_sum([bikes::DOUBLE FOR bikes IN [bike_in, bike_out] IF bikes >= 0]) AS bikes
    FROM readings WHERE ts IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY station_id, ts)
),
calibrated AS (
    SELECT kept.*, CASE WHEN korrekturfaktor > 0 AND isfinite(korrekturfaktor) THEN korrekturfaktor END AS factor
    FROM kept LEFT JOIN entries ON kept.station_id = entries.station_id AND ts >= valid_from AND ts < valid_until
    WHERE bikes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kept.station_id, ts ORDER BY objectid DESC) = 1
)
SELECT station_id, ts::DATE AS reading_date, count(*) AS n_readings, count(*) - count(factor) AS n_uncorrected,
    sum(bikes) AS raw_total, sum(bikes * coalesce(factor, 1)) AS corrected_total
FROM calibrated GROUP BY ALL
