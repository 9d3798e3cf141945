WITH kept AS (
    SELECT *, strftime(max(local_date) OVER (PARTITION BY area_id), '%m%d')::INTEGER AS cutoff
    FROM $paired_slots
    QUALIFY month * 100 + day(local_date) <= cutoff
), years AS (
    SELECT area_id, year, cutoff, min(local_date) AS first_date, count(*) AS slots,
        avg(consumption) AS avg_consumption,
        100 * sum(production) / sum(consumption) AS self_sufficiency_pct
    FROM kept
    GROUP BY ALL
)
SELECT y.*, y.self_sufficiency_pct - b.self_sufficiency_pct AS change_points
FROM years y
LEFT JOIN years b ON b.area_id = y.area_id AND b.year = y.year - 1
