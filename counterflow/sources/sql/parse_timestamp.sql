SELECT response_id, line_no, time_text AS written, ts
FROM count_records WHERE reason IS DISTINCT FROM 'missing_column'
