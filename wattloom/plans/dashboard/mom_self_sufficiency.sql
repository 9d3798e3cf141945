WITH months AS $monthly_balance
SELECT m.area_id, m.year, m.month, m.self_sufficiency_pct, b.self_sufficiency_pct AS previous_pct,
    100 * (m.self_sufficiency_pct - previous_pct) / previous_pct AS change_pct
FROM months m
LEFT JOIN months b ON b.area_id = m.area_id AND b.year * 12 + b.month = m.year * 12 + m.month - 1
