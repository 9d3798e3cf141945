-- Cleans the enclosing statement's readings onto their grids.
WITH kept AS $repair_stage, grid AS (
    SELECT area_id, series, unnest(generate_series(first_ts, last_ts, INTERVAL 15 MINUTE)) AS ts_utc
    FROM (SELECT DISTINCT area_id, series, first_ts, last_ts FROM kept)
), aligned AS (
    SELECT area_id, series, ts_utc, raw_value, is_outlier,
        row_number() OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS p,
        if(value IS NOT NULL, {'p': p, 'v': value}, NULL) AS known
    FROM grid
    LEFT JOIN kept USING (area_id, series, ts_utc)
), anchored AS (
    SELECT *, last(known IGNORE NULLS) OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS a,
        last(known IGNORE NULLS) OVER (PARTITION BY area_id, series ORDER BY ts_utc DESC) AS b
    FROM aligned
)
SELECT area_id, series, ts_utc, timezone('Europe/Helsinki', timezone('UTC', ts_utc)) AS ts_local,
    coalesce(known.v, a.v + (b.v - a.v) * (p - a.p) / (b.p - a.p), a.v, b.v) AS value,
    coalesce(is_outlier, false) AS is_outlier,
    CASE WHEN raw_value > 0 THEN 'measured' WHEN raw_value <= 0 THEN 'repaired'
        ELSE 'filled' END AS origin
FROM anchored
