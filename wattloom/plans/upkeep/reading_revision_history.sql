WITH messages AS (
    SELECT DISTINCT area_id, series, timezone('UTC', start_utc) AS start_utc, update_id,
        CASE WHEN isfinite(reading) THEN reading END AS value,
        timezone('UTC', published_at) AS valid_from
    FROM meter_updates
    WHERE start_utc IS NOT NULL
), openers AS (
    FROM messages
    WINDOW along AS (PARTITION BY area_id, series, start_utc ORDER BY valid_from, update_id)
    QUALIFY row_number() OVER along = 1 OR value IS DISTINCT FROM lag(value) OVER along
)
SELECT area_id, series, start_utc, (row_number() OVER along)::INTEGER AS version_no, value,
    update_id, valid_from, lead(valid_from) OVER along AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW along AS (PARTITION BY area_id, series, start_utc ORDER BY valid_from, update_id)
