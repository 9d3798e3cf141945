-- Pairs consumption and production in the enclosing statement's slots.
SELECT area_id, ts_utc, c.ts_local, c.ts_local::DATE AS local_date,
    year(c.ts_local)::INTEGER AS year, month(c.ts_local)::INTEGER AS month,
    c.value AS consumption, p.value AS production, w.value AS wind,
    c.is_outlier AS consumption_is_outlier, p.is_outlier AS production_is_outlier
FROM (FROM slots WHERE series = 'consumption') c
JOIN (FROM slots WHERE series = 'production') p USING (area_id, ts_utc)
LEFT JOIN (FROM slots WHERE series = 'wind') w USING (area_id, ts_utc)
WHERE c.value IS NOT NULL AND p.value IS NOT NULL
