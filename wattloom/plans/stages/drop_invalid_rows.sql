FROM $dedup_keep_last WHERE ts_utc IS NOT NULL AND value IS NOT NULL
