WITH slots AS (
    SELECT *, origin = 'measured' AND NOT is_outlier AS is_plain
    FROM $meter_slots
    WHERE value IS NOT NULL
), pairs AS (
    SELECT area_id, year(c.ts_local)::INTEGER AS year, month(c.ts_local)::INTEGER AS month,
        c.value AS consumption, p.value AS production, c.is_plain AND p.is_plain AS is_plain
    FROM (FROM slots WHERE series = 'consumption') c
    JOIN (FROM slots WHERE series = 'production') p USING (area_id, ts_utc)
)
SELECT area_id, year, month, count(*) AS slots, count(*) FILTER (is_plain) AS plain_slots,
    100 * sum(production) / sum(consumption) AS self_sufficiency_pct,
    100 * sum(production) FILTER (is_plain) / sum(consumption) FILTER (is_plain) AS plain_pct,
    self_sufficiency_pct - plain_pct AS difference_points
FROM pairs
GROUP BY area_id, year, month
