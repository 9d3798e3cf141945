SELECT area_id,
    (row_number() OVER (
        PARTITION BY area_id ORDER BY round(abs(change_pct), 6) DESC, year, month
    ))::INTEGER AS swing_rank,
    year, month, previous_pct, self_sufficiency_pct, change_pct
FROM $mom_self_sufficiency
WHERE change_pct IS NOT NULL
QUALIFY swing_rank <= 3
