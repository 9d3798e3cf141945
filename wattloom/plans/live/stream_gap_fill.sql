WITH readings AS (FROM $last_messages WHERE value > 0 AND epoch_us(ts_utc) % 900000000 = 0)
SELECT area_id, series, ts_utc, value, origin = 'filled' AS is_estimated
FROM $grid_stage
