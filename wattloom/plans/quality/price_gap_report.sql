WITH lines AS (
    SELECT *, zone_id AS owner, 'price' AS series, INTERVAL 1 HOUR AS step FROM $typed_price_lines
)
SELECT owner AS zone_id, * EXCLUDE (owner, series)
FROM $gap_stage
