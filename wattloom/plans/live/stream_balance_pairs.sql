WITH usable AS (FROM $stream_latest_readings WHERE value > 0)
SELECT area_id, start_utc, c.value AS consumption, p.value AS production,
    p.value - c.value AS surplus, greatest(c.published_at, p.published_at) AS settled_at
FROM (FROM usable WHERE series = 'consumption') c
JOIN (FROM usable WHERE series = 'production') p USING (area_id, start_utc)
