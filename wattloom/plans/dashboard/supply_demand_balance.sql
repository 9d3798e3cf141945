SELECT area_id, ts_utc, ts_local, consumption, production, production - consumption AS surplus,
    consumption_is_outlier OR production_is_outlier AS has_outlier
FROM $paired_slots
