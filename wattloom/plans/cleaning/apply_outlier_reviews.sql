WITH verdicts AS (
    SELECT area_id, series, timezone('UTC', start_utc) AS ts_utc, verdict
    FROM outlier_reviews
    WHERE verdict IN ('sensor_error', 'real_event')
    QUALIFY row_number() OVER (
        PARTITION BY area_id, series, start_utc ORDER BY reviewed_at DESC, review_id DESC) = 1
), judged AS (
    SELECT area_id, series, ts_utc, is_outlier AND verdict = 'sensor_error' AS is_error,
        if(is_error, 0, raw_value) AS value
    FROM $repaired_meter_rows
    LEFT JOIN verdicts USING (area_id, series, ts_utc)
), reviewed AS (
    WITH readings AS (FROM judged)
    FROM $grid_stage
)
SELECT area_id, series, ts_utc, if(is_error, 'sensor_error', 'estimate') AS reason,
    ordinary.value AS old_value, reviewed.value AS new_value
FROM $meter_slots ordinary
JOIN reviewed USING (area_id, series, ts_utc)
LEFT JOIN judged USING (area_id, series, ts_utc)
WHERE is_error OR abs(new_value - old_value) > 1e-6 OR (new_value IS NULL AND old_value IS NOT NULL)
