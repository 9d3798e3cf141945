WITH months AS (
    SELECT area_id, year, month, avg(wind) AS avg_wind,
        100 * sum(production) / sum(consumption) AS self_sufficiency_pct,
        100 * sum(wind) / sum(consumption) AS wind_cover_pct
    FROM $paired_slots
    WHERE wind IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.self_sufficiency_pct - b.self_sufficiency_pct AS sufficiency_diff,
    m.avg_wind - b.avg_wind AS wind_diff,
    CASE sign(round(sufficiency_diff, 6)) * sign(round(wind_diff, 6))
        WHEN 1 THEN 'same' WHEN -1 THEN 'inverse' WHEN 0 THEN 'flat' END AS direction
FROM months m
LEFT JOIN months b ON b.area_id = m.area_id AND b.year * 12 + b.month = m.year * 12 + m.month - 1
