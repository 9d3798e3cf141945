SELECT area_id, series, timezone('UTC', start_utc) AS ts_utc,
    CASE WHEN isfinite(reading) THEN reading END AS value,
    update_id, timezone('UTC', published_at) AS published_at
FROM meter_updates
WHERE start_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_id, series, start_utc ORDER BY published_at DESC, update_id DESC) = 1
