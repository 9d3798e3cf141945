WITH raw_cells AS (
    SELECT zone_id, file_name, line_no, start_hour AS time_text, price AS value_text
    FROM price_readings
)
FROM $typed_cells
