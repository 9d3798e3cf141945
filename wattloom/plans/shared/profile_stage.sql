-- Profiles each series of the enclosing statement's lines.
FROM (
    SELECT owner, series, count(DISTINCT file_name) AS files, count(*) AS row_count,
        count(*) - count(ts_utc) AS null_time, count(*) - count(value) AS null_value,
        count(*) - count(DISTINCT ts_utc) - bool_or(ts_utc IS NULL)::INTEGER AS duplicate_time,
        CASE WHEN bool_or(value_state = 'junk') THEN 'text'
            WHEN bool_and(is_whole) THEN 'integer' ELSE 'float' END AS value_type,
        min(value) AS value_min, max(value) AS value_max,
        avg(value) AS value_mean, stddev_samp(value) AS value_std,
        count(*) FILTER (value < 0) AS negative_count, count(*) FILTER (value = 0) AS zero_count
    FROM lines
    GROUP BY owner, series
)
JOIN (
    SELECT owner, series, sum(expected_rows)::BIGINT AS expected_rows,
        sum(missing_intervals)::BIGINT AS missing_intervals
    FROM $gap_stage
    GROUP BY ALL
) USING (owner, series)
