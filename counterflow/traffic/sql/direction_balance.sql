SELECT station_id, sum(bike_in) AS bikes_in, sum(bike_out) AS bikes_out,
    sum(bike_in) / nullif(sum(total), 0) AS in_share,
    sum(bike_in) FILTER (morning) / nullif(sum(total) FILTER (morning), 0) AS morning_in_share,
    sum(bike_in) FILTER (evening) / nullif(sum(total) FILTER (evening), 0) AS evening_in_share
FROM (
    SELECT *, isodow(ts) <= 5 AND hour(ts) BETWEEN 6 AND 9 AS morning,
        isodow(ts) <= 5 AND hour(ts) BETWEEN 15 AND 18 AS evening
    FROM bike_readings WHERE bike_in >= 0 AND bike_out >= 0)
GROUP BY station_id
