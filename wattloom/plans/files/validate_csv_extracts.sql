WITH files AS (
    SELECT folder_id, file_name, series, time_cell IS NOT NULL AND value_cell IS NOT NULL AS is_bound,
        max(row_no) AS data_lines, count(*) FILTER (len(cells) < width) AS short,
        count(*) FILTER (len(cells) > width) AS long
    FROM $bound_extract_lines
    GROUP BY ALL
)
SELECT folder_id, file_name, series,
    CASE WHEN series IS NULL THEN 'unmatched' WHEN NOT is_bound THEN 'bad_header'
        WHEN data_lines = 0 THEN 'no_rows' ELSE 'ok' END AS status,
    data_lines, if(is_bound, short, NULL) AS short_lines, if(is_bound, long, NULL) AS long_lines
FROM files
