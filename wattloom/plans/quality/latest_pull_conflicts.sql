SELECT DISTINCT area_id, l.series, ts_utc,
    first(file_name) OVER by_name AS name_file, first(value) OVER by_name AS name_value,
    first(file_name) OVER by_pull AS pull_file, first(value) OVER by_pull AS pull_value,
    timezone('UTC', first(f.pulled_at) OVER by_pull) AS pulled_at
FROM $typed_meter_lines l
LEFT JOIN meter_files f USING (area_id, file_name)
WHERE ts_utc IS NOT NULL
WINDOW by_name AS (PARTITION BY area_id, l.series, ts_utc ORDER BY file_name DESC, line_no DESC),
    by_pull AS (PARTITION BY area_id, l.series, ts_utc
        ORDER BY f.pulled_at DESC NULLS LAST, file_name DESC, line_no DESC)
QUALIFY name_value IS DISTINCT FROM pull_value
