WITH lines AS (
    SELECT *, zone_id AS owner, 'price' AS series, INTERVAL 1 HOUR AS step FROM $typed_price_lines
)
SELECT owner AS zone_id, files, row_count, null_time AS null_hour, null_value AS null_price,
    duplicate_time AS duplicate_hour, value_type AS price_type, value_min AS price_min,
    value_max AS price_max, value_mean AS price_mean, value_std AS price_std,
    negative_count AS negative_price_count, zero_count AS zero_price_count,
    expected_rows, missing_intervals
FROM $profile_stage
