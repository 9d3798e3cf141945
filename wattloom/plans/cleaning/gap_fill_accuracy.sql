WITH measured AS (
    SELECT area_id, series, value, floor(epoch(ts_utc) / 900)::BIGINT AS slot
    FROM $meter_slots
    WHERE origin = 'measured'
), trials AS (
    SELECT a.*, b.value AS last_value, unnest(range(1, gap_slots + 1)) AS steps
    FROM (SELECT *, unnest([3, 23, 95]) AS gap_slots FROM measured) a
    JOIN measured b ON b.area_id = a.area_id AND b.series = a.series
        AND b.slot = a.slot + gap_slots + 1
), errors AS (
    SELECT t.area_id, t.series, gap_slots, h.value,
        t.value + (last_value - t.value) * steps / (gap_slots + 1) - h.value AS error
    FROM trials t
    JOIN measured h ON h.area_id = t.area_id AND h.series = t.series AND h.slot = t.slot + steps
)
SELECT area_id, series, gap_slots, count(*) AS hidden_slots, avg(abs(error)) AS mae,
    avg(error) AS bias, 100 * sum(abs(error)) / sum(value) AS error_pct
FROM errors
GROUP BY ALL
