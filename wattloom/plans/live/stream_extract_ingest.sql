SELECT folder_id, series, ts_utc, value, file_name, row_no
FROM $typed_extract_lines
WHERE ts_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folder_id, series, ts_utc ORDER BY file_name DESC, row_no DESC) = 1
