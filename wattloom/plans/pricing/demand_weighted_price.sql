SELECT area_id, year(s.ts_local)::INTEGER AS year, month(s.ts_local)::INTEGER AS month,
    count(*) AS slots, count(price) AS priced_slots, sum(price * value * 0.25) AS cost_eur,
    sum(price * value) / sum(value) FILTER (price IS NOT NULL) AS weighted_price,
    avg(price) AS simple_price
FROM $meter_slots s
LEFT JOIN grid_areas a USING (area_id)
LEFT JOIN $last_price_lines p ON p.zone_id = a.zone_id AND p.ts_utc = date_trunc('hour', s.ts_utc)
WHERE series = 'consumption' AND value IS NOT NULL AND strftime(s.ts_local, '%Y-%m') <> '2026-08'
GROUP BY ALL
