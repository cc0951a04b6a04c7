SELECT row_number() OVER (ORDER BY first_row_no) AS position, station_id FROM series_figures
