SELECT area_id, series, count(*) AS n, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (is_outlier AND raw_value < lower_fence) AS low_outliers,
    count(*) FILTER (is_outlier AND raw_value > upper_fence) AS high_outliers
FROM $repaired_meter_rows
GROUP BY ALL
