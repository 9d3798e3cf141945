SELECT area_id, file_name, line_no, series, ts_utc, value, count(*) OVER instant AS copies,
    row_number() OVER (instant ORDER BY file_name DESC, line_no DESC) = 1 AS is_kept,
    ts_utc IS NOT NULL AND count(DISTINCT value) OVER instant > 1 AS is_mismatch
FROM $typed_meter_lines
WINDOW instant AS (PARTITION BY area_id, series, ts_utc)
QUALIFY copies > 1
