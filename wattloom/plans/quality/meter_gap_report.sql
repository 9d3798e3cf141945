WITH lines AS (SELECT *, area_id AS owner, INTERVAL 15 MINUTE AS step FROM $typed_meter_lines)
SELECT owner AS area_id, * EXCLUDE (owner)
FROM $gap_stage
