WITH meter_readings AS (
    SELECT folder_id AS area_id, series, file_name, row_no AS line_no,
        time_text AS start_time, value_text AS reading
    FROM $typed_extract_lines
    WHERE series <> 'price'
)
FROM $publish_dashboard_tables
