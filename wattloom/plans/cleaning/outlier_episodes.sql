WITH marked AS (
    SELECT *,
        sum((NOT is_outlier)::INTEGER) OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS run,
        sum(is_outlier::INTEGER) OVER (PARTITION BY area_id, ts_utc) > 1 AS is_shared
    FROM $meter_slots
)
SELECT area_id, series, min(ts_utc) AS first_slot, max(ts_utc) AS last_slot, count(*) AS slots,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    count(*) FILTER (is_shared) AS shared_slots
FROM marked
WHERE is_outlier
GROUP BY area_id, series, run
