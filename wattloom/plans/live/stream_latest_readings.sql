SELECT area_id, series, ts_utc AS start_utc, value, update_id, published_at FROM $last_messages
