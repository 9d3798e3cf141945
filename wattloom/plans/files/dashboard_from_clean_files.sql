WITH written AS (
    SELECT area_id AS folder_id, series, ts_local, value,
        row_number() OVER (PARTITION BY area_id, series, ts_local ORDER BY ts_utc) AS occurrence
    FROM $extract_slots
    WHERE value IS NOT NULL
)
FROM (
    SELECT folder_id, year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
        count(*) AS slots, avg(c.value) AS avg_consumption, avg(p.value) AS avg_production,
        100 * sum(p.value) / sum(c.value) AS self_sufficiency_pct
    FROM (FROM written WHERE series = 'consumption') c
    JOIN (FROM written WHERE series = 'production') p USING (folder_id, ts_local, occurrence)
    GROUP BY ALL
)
LEFT JOIN $clean_price_files USING (folder_id, year, month)
