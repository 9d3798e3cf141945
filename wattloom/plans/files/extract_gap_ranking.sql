WITH lines AS (
    SELECT *, folder_id AS owner, if(series = 'price', INTERVAL 1 HOUR, INTERVAL 15 MINUTE) AS step
    FROM $typed_extract_lines
)
SELECT owner AS folder_id, file_name, series, row_count, expected_rows, missing_intervals,
    100 * missing_intervals / nullif(expected_rows, 0) AS missing_pct,
    row_number() OVER (ORDER BY missing_intervals DESC, owner, file_name) AS gap_rank
FROM $gap_stage
