SELECT area_id, year, month, zone_id, self_sufficiency_pct, avg_price_eur_mwh
FROM $monthly_balance
LEFT JOIN grid_areas USING (area_id)
LEFT JOIN $clean_monthly_prices USING (zone_id, year, month)
