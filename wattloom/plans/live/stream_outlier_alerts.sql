SELECT DISTINCT update_id, area_id, series, timezone('UTC', start_utc) AS start_utc, reading,
    lower_fence, upper_fence,
    CASE WHEN reading <= 0 THEN 'non_positive' WHEN reading < lower_fence - 1e-9 THEN 'low'
        WHEN reading > upper_fence + 1e-9 THEN 'high' END AS alert
FROM meter_updates
LEFT JOIN $iqr_fences USING (area_id, series)
WHERE isfinite(reading) AND alert IS NOT NULL
