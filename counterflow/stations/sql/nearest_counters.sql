SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INT AS neighbour_no,
    neighbour_id, distance_m
FROM distances WHERE neighbour_status = 'aktuell' AND distance_m <= 2000 QUALIFY neighbour_no <= 3
