SELECT zone_id, year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
    count(price) AS priced_hours, avg(price) AS avg_price_eur_mwh
FROM $last_price_lines
WHERE strftime(ts_local, '%Y-%m') <> '2026-08'
GROUP BY ALL
