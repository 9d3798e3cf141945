WITH RECURSIVE fit AS (
    SELECT area_id, year, month, self_sufficiency_pct,
        0::DOUBLE AS year_level, 0::DOUBLE AS month_effect, 0 AS sweeps
    FROM $monthly_balance
    UNION ALL
    SELECT area_id, year, month, self_sufficiency_pct, new_level,
        median(self_sufficiency_pct - new_level) OVER (PARTITION BY area_id, month), sweeps + 1
    FROM (
        SELECT *,
            median(self_sufficiency_pct - month_effect) OVER (PARTITION BY area_id, year) AS new_level
        FROM fit
        WHERE sweeps < 10
    )
)
SELECT * EXCLUDE (sweeps), self_sufficiency_pct - year_level - month_effect AS residual
FROM fit
WHERE sweeps = 10
