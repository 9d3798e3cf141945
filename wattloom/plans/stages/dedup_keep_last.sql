SELECT area_id, series, ts_utc, value, file_name, line_no
FROM $typed_meter_lines
QUALIFY row_number() OVER (
    PARTITION BY area_id, series, ts_utc ORDER BY file_name DESC, line_no DESC) = 1
