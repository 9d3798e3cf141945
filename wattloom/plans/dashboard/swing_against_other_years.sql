SELECT area_id, year, month, change_pct, count(*) OVER rest AS other_years,
    avg(change_pct) OVER rest AS usual_change_pct, change_pct - usual_change_pct AS excess_points
FROM $mom_self_sufficiency
WHERE change_pct IS NOT NULL
WINDOW rest AS (PARTITION BY area_id, month ORDER BY year
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
