SELECT export_id, line_no, cell AS id1, whole AS station_id FROM export_cells WHERE title = 'id1'
