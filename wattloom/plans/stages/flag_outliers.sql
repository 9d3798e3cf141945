SELECT area_id, series, ts_utc, raw_value AS value, lower_fence, upper_fence, is_outlier
FROM $repaired_meter_rows
