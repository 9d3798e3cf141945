SELECT area_id, month, max(self_sufficiency_pct) FILTER (year = 2024) AS pct_2024,
    max(self_sufficiency_pct) FILTER (year = 2025) AS pct_2025,
    max(self_sufficiency_pct) FILTER (year = 2026) AS pct_2026
FROM $monthly_balance
WHERE year BETWEEN 2024 AND 2026
GROUP BY ALL
