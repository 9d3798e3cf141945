SELECT area_id, series, ts_utc, value, file_name, line_no,
    NOT bool_or(time_state = 'junk') OVER (PARTITION BY area_id, file_name) AS file_passed
FROM $typed_meter_lines
