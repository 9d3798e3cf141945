SELECT folder_id, file_name, row_no, series, ts_utc, value FROM $typed_extract_lines
