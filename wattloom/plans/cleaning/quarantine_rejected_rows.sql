WITH judged AS (
    SELECT *, CASE WHEN ts_utc IS NULL THEN 'bad_time'
        WHEN row_number() OVER (
            PARTITION BY area_id, series, ts_utc ORDER BY file_name DESC, line_no DESC) > 1
            THEN 'superseded'
        WHEN value IS NULL THEN 'missing_value' END AS early_reason
    FROM $typed_meter_lines
)
SELECT area_id, file_name, line_no, series, start_time, reading,
    coalesce(early_reason, 'off_grid') AS reason
FROM judged
QUALIFY early_reason IS NOT NULL
    OR (epoch_us(ts_utc) - min(epoch_us(ts_utc)) FILTER (early_reason IS NULL)
        OVER (PARTITION BY area_id, series)) % 900000000 <> 0
