WITH positive AS (
    SELECT *, lag(if(is_outlier, NULL, {'ts': ts_utc, 'v': value}) IGNORE NULLS) OVER along AS a,
        lead(if(is_outlier, NULL, {'ts': ts_utc, 'v': value}) IGNORE NULLS) OVER along AS b,
        lag(is_outlier) OVER along
            AND lag(ts_utc) OVER along >= ts_utc - INTERVAL 15 MINUTE AS continues
    FROM $repaired_meter_rows
    WHERE raw_value > 0
    WINDOW along AS (PARTITION BY area_id, series ORDER BY ts_utc)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY area_id, series ORDER BY ts_utc) AS run
    FROM positive
    WHERE is_outlier
), flagged AS (
    SELECT *, count(*) OVER (PARTITION BY area_id, series, run) AS run_length,
        value = lag(value) OVER in_run OR value = lead(value) OVER in_run AS is_repeated,
        list_avg([if(a.ts >= ts_utc - INTERVAL 6 HOUR, a.v, NULL),
            if(b.ts <= ts_utc + INTERVAL 6 HOUR, b.v, NULL)]) AS baseline
    FROM numbered
    WINDOW in_run AS (PARTITION BY area_id, series, run ORDER BY ts_utc)
)
SELECT area_id, series, ts_utc, value, baseline, run_length,
    CASE WHEN count(*) OVER (PARTITION BY area_id, ts_utc, value > upper_fence) > 1
            THEN 'other_series'
        WHEN greatest(value / baseline, baseline / value) <= 1.5 THEN 'smooth_crossing'
        WHEN is_repeated THEN 'stuck_value'
        WHEN run_length >= 4 THEN 'sustained'
        ELSE 'isolated_jump' END AS evidence,
    if(evidence IN ('stuck_value', 'isolated_jump'), 'sensor_error', 'real_event') AS cause
FROM flagged
