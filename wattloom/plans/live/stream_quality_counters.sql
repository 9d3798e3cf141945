SELECT area_id, series, count(*) AS row_count, count(*) - count(ts_utc) AS null_time,
    count(*) - count(value) AS null_value, count(*) FILTER (value <= 0) AS non_positive,
    min(value) AS value_min, max(value) AS value_max, avg(value) AS value_mean,
    stddev_samp(value) AS value_std, max(ts_utc) AS last_ts
FROM $typed_meter_lines
GROUP BY ALL
