WITH lines AS $typed_meter_lines, grid AS (
    SELECT area_id, series, file_name,
        unnest(generate_series(min(ts_utc), max(ts_utc), INTERVAL 15 MINUTE)) AS ts_utc
    FROM lines
    GROUP BY area_id, series, file_name
)
SELECT area_id, series, file_name, ts_utc, seen IS NOT NULL AS in_other_file
FROM grid
ANTI JOIN lines USING (area_id, series, file_name, ts_utc)
LEFT JOIN (SELECT DISTINCT area_id, series, ts_utc, true AS seen FROM lines)
    USING (area_id, series, ts_utc)
