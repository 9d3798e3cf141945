SELECT area_id, series, ts_utc, value FROM $dedup_keep_last
