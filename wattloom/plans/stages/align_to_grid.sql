SELECT area_id, series, ts_utc, r.value
FROM $meter_slots
LEFT JOIN $repaired_meter_rows r USING (area_id, series, ts_utc)
