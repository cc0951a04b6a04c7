SELECT * EXCLUDE (first_row_no) FROM series_figures
