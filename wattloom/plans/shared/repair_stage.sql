-- Drops, flags and repairs the enclosing statement's readings.
WITH usable AS (
    SELECT area_id, series, ts_utc, value AS raw_value,
        row_number() OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS p,
        if(value > 0, {'ts': ts_utc, 'p': p, 'v': value}, NULL) AS good
    FROM readings
    WHERE ts_utc IS NOT NULL AND value IS NOT NULL
), fences AS (
    SELECT area_id, series, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
        quantile_cont(raw_value, 0.25) AS q1, quantile_cont(raw_value, 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM usable
    GROUP BY area_id, series
), anchored AS (
    SELECT *, lag(good IGNORE NULLS) OVER along AS a, lead(good IGNORE NULLS) OVER along AS b
    FROM usable
    WINDOW along AS (PARTITION BY area_id, series ORDER BY ts_utc)
)
SELECT * EXCLUDE (p, good, a, b), a.ts AS previous_ts, b.ts AS next_ts,
    (epoch_us(ts_utc) - epoch_us(first_ts)) % 900000000 = 0 AS on_grid,
    raw_value > 0 AND (raw_value < lower_fence - 1e-9 OR raw_value > upper_fence + 1e-9) AS is_outlier,
    coalesce(good.v, a.v + (b.v - a.v) * (p - a.p) / (b.p - a.p), a.v, b.v) AS value
FROM anchored
JOIN fences USING (area_id, series)
