SELECT area_id, series, ts_utc, if(update_id IS NULL, s.value, m.value) AS value, update_id,
    CASE WHEN update_id IS NULL THEN 'untouched' WHEN was_stored IS NULL THEN 'inserted'
        WHEN s.value IS NOT DISTINCT FROM m.value THEN 'confirmed' ELSE 'changed' END AS action
FROM (SELECT *, true AS was_stored FROM $last_meter_lines WHERE ts_utc IS NOT NULL) s
FULL JOIN $last_messages m USING (area_id, series, ts_utc)
