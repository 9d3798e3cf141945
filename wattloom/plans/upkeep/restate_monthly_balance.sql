WITH slots AS $merged_slots, restated AS (
    SELECT area_id, year, month, count(*) AS slots, 100 * sum(production) / sum(consumption) AS pct
    FROM $pair_stage
    GROUP BY ALL
)
SELECT area_id, year, month, coalesce(o.slots, 0) AS old_slots, coalesce(n.slots, 0) AS new_slots,
    o.self_sufficiency_pct AS old_pct, n.pct AS new_pct,
    CASE WHEN old_slots = 0 THEN 'added' WHEN new_slots = 0 THEN 'removed'
        WHEN old_slots <> new_slots OR abs(old_pct - new_pct) > 1e-6 THEN 'restated'
        ELSE 'same' END AS status
FROM $monthly_balance o
FULL JOIN restated n USING (area_id, year, month)
