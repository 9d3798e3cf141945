WITH raw_cells AS (SELECT *, start_time AS time_text, reading AS value_text FROM meter_readings)
FROM $typed_cells
