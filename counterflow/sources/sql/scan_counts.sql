SELECT response_id, line_no, station_id, ts, bike_in, bike_out, foot_in, foot_out
FROM count_records JOIN valid_responses USING (response_id)
