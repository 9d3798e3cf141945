SELECT area_id, series, ts_utc,
    CASE WHEN o.origin IS NULL THEN 'inserted' WHEN n.origin IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_type,
    o.value AS old_value, n.value AS new_value,
    o.is_outlier AS old_is_outlier, n.is_outlier AS new_is_outlier
FROM $meter_slots o
FULL JOIN $merged_slots n USING (area_id, series, ts_utc)
WHERE o.is_outlier IS DISTINCT FROM n.is_outlier
    OR (o.value IS NULL) <> (n.value IS NULL) OR abs(o.value - n.value) > 1e-6
