SELECT area_id, series, ts_utc, raw_value, value AS repaired_value, previous_ts, next_ts
FROM $repaired_meter_rows
WHERE raw_value <= 0
