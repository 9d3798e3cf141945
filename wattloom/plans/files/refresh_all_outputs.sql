WITH written AS (
    SELECT folder_id, series, year * 100 + month AS label FROM $clean_meter_files
    UNION ALL
    SELECT folder_id, 'price', year * 100 + month FROM $clean_price_files
)
SELECT folder_id, series, files, raw_rows, count(label) AS rows_written,
    min(label) AS first_month, max(label) AS last_month
FROM (
    SELECT folder_id, series, count(DISTINCT file_name) AS files, count(*) AS raw_rows
    FROM $load_csv_extracts
    GROUP BY ALL
)
LEFT JOIN written USING (folder_id, series)
GROUP BY ALL
