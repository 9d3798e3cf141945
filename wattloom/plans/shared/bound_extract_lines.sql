-- The non-blank lines of every archived file, split into cells and bound to the file's header.
WITH files AS (
    SELECT folder_id, file_name, series, field_sep, time_column, value_column
    FROM (SELECT DISTINCT folder_id, file_name FROM extract_lines)
    LEFT JOIN dataset_specs
        ON regexp_full_match(file_name, replace(regexp_escape(file_pattern), '\*', '.*'))
    QUALIFY row_number() OVER (PARTITION BY folder_id, file_name ORDER BY series) = 1
), split AS (
    SELECT folder_id, file_name, series, time_column, value_column,
        row_number() OVER (PARTITION BY folder_id, file_name ORDER BY line_no) - 1 AS row_no,
        regexp_extract_all(
            if(row_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || field_sep,
            '((?:"[^"]*"|[^' || regexp_escape(field_sep) || '])*)' || regexp_escape(field_sep),
            1) AS quoted
    FROM files
    LEFT JOIN (FROM extract_lines WHERE line_text <> '') USING (folder_id, file_name)
), unquoted AS (
    SELECT *, [if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) FOR c IN quoted] AS cells FROM split
)
SELECT folder_id, file_name, l.series, l.row_no, l.cells, len(h.cells) AS width,
    list_position(h.cells, h.time_column) AS time_cell,
    list_position(h.cells, h.value_column) AS value_cell
FROM unquoted l
JOIN (FROM unquoted WHERE row_no = 0) h USING (folder_id, file_name)
