WITH lines AS $typed_meter_lines, loaded AS (
    SELECT area_id, series, count(*) AS raw_rows, count(DISTINCT file_name) AS files
    FROM lines
    GROUP BY ALL
), deduplicated AS (
    SELECT area_id, series, sum(copies - 1)::BIGINT AS removed,
        count(*) FILTER (versions > 1 AND ts_utc IS NOT NULL) AS mismatched
    FROM (
        SELECT area_id, series, ts_utc, count(*) AS copies, count(DISTINCT value) AS versions
        FROM lines
        GROUP BY ALL
    )
    GROUP BY ALL
), dropped AS (
    SELECT area_id, series, count(*) FILTER (ts_utc IS NULL) AS bad_time,
        count(*) FILTER (ts_utc IS NOT NULL AND value IS NULL) AS no_value
    FROM $last_meter_lines
    GROUP BY ALL
), repaired AS (
    SELECT area_id, series, lower_fence, upper_fence, count(*) AS remaining,
        count(*) FILTER (raw_value <= 0) AS non_positive, count(*) FILTER (is_outlier) AS outliers,
        count(*) FILTER (NOT on_grid) AS off_grid
    FROM $repaired_meter_rows
    GROUP BY ALL
), filled AS (
    SELECT area_id, series, count(*) AS slots FROM $meter_slots GROUP BY ALL
)
SELECT area_id, series, raw_rows, files, removed AS duplicate_timestamps_removed,
    mismatched AS duplicates_with_mismatched_values, bad_time AS dropped_bad_timestamp,
    no_value AS dropped_missing_value, bad_time + no_value AS rows_dropped_total,
    lower_fence AS iqr_lower_bound, upper_fence AS iqr_upper_bound,
    coalesce(non_positive, 0) AS values_non_positive, coalesce(outliers, 0) AS values_flagged_outlier,
    coalesce(off_grid, 0) AS off_grid_rows,
    coalesce(slots - remaining, 0) AS missing_intervals_filled, coalesce(slots, 0) AS clean_rows
FROM loaded
JOIN deduplicated USING (area_id, series)
JOIN dropped USING (area_id, series)
LEFT JOIN repaired USING (area_id, series)
LEFT JOIN filled USING (area_id, series)
