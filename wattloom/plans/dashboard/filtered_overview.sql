WITH selected AS (
    FROM $paired_slots
    WHERE year IN (2025, 2026)
        AND strftime(local_date, '%m-%Y') IN ('10-2024', '01-2025', '10-2025', '03-2026')
)
SELECT area_id, local_date, days_in_window, consumption_7d, production_7d, selection_sufficiency_pct
FROM $rolling_supply_demand
SEMI JOIN selected USING (area_id, local_date)
JOIN (
    SELECT area_id, 100 * sum(production) / sum(consumption) AS selection_sufficiency_pct
    FROM selected
    GROUP BY ALL
) USING (area_id)
