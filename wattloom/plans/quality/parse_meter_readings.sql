SELECT area_id, file_name, line_no, series, ts_utc, value, time_state, value_state
FROM $typed_meter_lines
