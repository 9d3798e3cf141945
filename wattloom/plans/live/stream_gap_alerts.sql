SELECT *, len(range(last_seen, next_seen, INTERVAL 15 MINUTE)) - 1 AS missing_slots
FROM (
    SELECT area_id, series, ts_utc AS last_seen,
        lead(ts_utc) OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS next_seen
    FROM $last_messages
)
WHERE next_seen > last_seen + INTERVAL 15 MINUTE
