WITH lines AS (
    SELECT *, folder_id AS owner, if(series = 'price', INTERVAL 1 HOUR, INTERVAL 15 MINUTE) AS step
    FROM $typed_extract_lines
)
SELECT owner AS folder_id, * EXCLUDE (owner) REPLACE (
    if(series = 'price', negative_count, NULL) AS negative_count,
    if(series = 'price', zero_count, NULL) AS zero_count)
FROM $profile_stage
