SELECT folder_id, year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
    avg(value) AS avg_price_eur_mwh
FROM (
    SELECT *, timezone('Europe/Helsinki', timezone('UTC', ts_utc)) AS ts_local
    FROM $stream_extract_ingest
)
WHERE series = 'price' AND strftime(ts_local, '%Y-%m') <> '2026-08'
GROUP BY ALL
