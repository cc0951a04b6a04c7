SELECT * FROM export_records
