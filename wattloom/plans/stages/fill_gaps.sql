SELECT area_id, series, ts_utc, value, origin FROM $meter_slots
