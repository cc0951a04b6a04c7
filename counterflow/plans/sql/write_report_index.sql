SELECT row_number() OVER (ORDER BY first_row_no) AS position, station_id, 'Bike Counts – All Stations' AS page_title,
    'Station ' || station_id AS label, 'Bike Counts – Station ' || station_id AS chart_title,
    'Bike counts for station ' || station_id AS description, 'station_' || station_id || '.png' AS file_name,
    'plots/' || file_name AS object_key
FROM series_figures JOIN selected_ids USING (station_id)
