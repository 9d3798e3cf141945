WITH readings AS (
    SELECT folder_id AS area_id, series, ts_utc, value
    FROM $stream_extract_ingest
    WHERE series <> 'price'
)
FROM $grid_stage
