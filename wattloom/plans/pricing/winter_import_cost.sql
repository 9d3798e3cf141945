SELECT area_id, year, if(month <= 2, 'winter', 'rest') AS season,
    sum(0.25 * consumption) AS demand_mwh, sum(imported) AS import_mwh,
    coalesce(sum(imported) FILTER (price IS NOT NULL), 0) AS priced_import_mwh,
    coalesce(sum(imported * price), 0) AS import_cost_eur
FROM (SELECT *, 0.25 * greatest(consumption - production, 0) AS imported FROM $paired_slots) s
LEFT JOIN grid_areas a USING (area_id)
LEFT JOIN $last_price_lines p ON p.zone_id = a.zone_id AND p.ts_utc = date_trunc('hour', s.ts_utc)
GROUP BY ALL
