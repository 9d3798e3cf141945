WITH marked AS (
    SELECT *, sum((origin <> 'filled')::INTEGER) OVER along AS run,
        lag(value) OVER along AS value_before, lead(value) OVER along AS value_after
    FROM $meter_slots
    WINDOW along AS (PARTITION BY area_id, series ORDER BY ts_utc)
)
SELECT area_id, series, min(ts_utc) AS first_slot, max(ts_utc) AS last_slot, count(*) AS slots,
    arg_min_null(value_before, ts_utc) AS value_before,
    arg_max_null(value_after, ts_utc) AS value_after
FROM marked
WHERE origin = 'filled'
GROUP BY area_id, series, run
