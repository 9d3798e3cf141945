SELECT area_id, series, year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
    count(*) FILTER (origin = 'measured') AS measured_slots,
    count(*) FILTER (origin = 'repaired') AS repaired_slots,
    count(*) FILTER (origin = 'filled') AS filled_slots,
    100 * count(*) FILTER (origin <> 'measured') / count(*) AS estimated_pct,
    avg(value) FILTER (origin = 'measured') AS measured_mean, avg(value) AS clean_mean
FROM $meter_slots
GROUP BY ALL
