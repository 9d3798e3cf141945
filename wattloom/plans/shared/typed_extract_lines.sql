WITH raw_cells AS (
    SELECT folder_id, file_name, row_no, series,
        cells[time_cell] AS time_text, cells[value_cell] AS value_text
    FROM $bound_extract_lines
    WHERE row_no > 0 AND time_cell IS NOT NULL AND value_cell IS NOT NULL
)
FROM $typed_cells
