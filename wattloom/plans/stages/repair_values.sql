SELECT area_id, series, ts_utc, raw_value, value, raw_value <= 0 AS is_repaired, is_outlier
FROM $repaired_meter_rows
