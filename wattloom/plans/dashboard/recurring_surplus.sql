SELECT area_id, month, count(*) AS complete_years,
    count(*) FILTER (round(self_sufficiency_pct, 6) > 100) AS surplus_years,
    min(self_sufficiency_pct) AS min_pct, max(self_sufficiency_pct) AS max_pct,
    complete_years >= 2 AND surplus_years = complete_years AS is_recurring
FROM $months_of_complete_years
GROUP BY area_id, month
