WITH months AS $price_overlay, moves AS (
    SELECT m.* EXCLUDE (zone_id),
        100 * (m.self_sufficiency_pct - b.self_sufficiency_pct) / b.self_sufficiency_pct
            AS sufficiency_change_pct,
        100 * (m.avg_price_eur_mwh - b.avg_price_eur_mwh) / nullif(abs(b.avg_price_eur_mwh), 0)
            AS price_change_pct,
        CASE sign(round(m.self_sufficiency_pct - b.self_sufficiency_pct, 6))
                * sign(round(m.avg_price_eur_mwh - b.avg_price_eur_mwh, 6))
            WHEN 1 THEN 'same' WHEN -1 THEN 'inverse' WHEN 0 THEN 'flat' END AS direction
    FROM months m
    LEFT JOIN months b ON b.area_id = m.area_id AND b.year * 12 + b.month = m.year * 12 + m.month - 1
)
SELECT *, CASE WHEN sufficiency_change_pct IS NOT NULL THEN row_number() OVER (
        PARTITION BY area_id
        ORDER BY round(abs(sufficiency_change_pct), 6) DESC NULLS LAST, year, month)
    END::INTEGER AS swing_rank
FROM moves
