WITH months AS $clean_monthly_prices
SELECT m.*, b.avg_price_eur_mwh AS previous_price,
    100 * (m.avg_price_eur_mwh - previous_price) / nullif(abs(previous_price), 0) AS change_pct
FROM months m
LEFT JOIN months b ON b.zone_id = m.zone_id AND b.year * 12 + b.month = m.year * 12 + m.month - 1
