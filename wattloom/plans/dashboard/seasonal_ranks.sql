WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY area_id, measure, year ORDER BY round(figure, 6) DESC, month))::INTEGER AS place
    FROM (
        SELECT *, unnest(['self_sufficiency', 'demand']) AS measure,
            unnest([self_sufficiency_pct, demand]) AS figure
        FROM $months_of_complete_years
    )
)
SELECT area_id, measure, month, count(*) AS complete_years,
    min(place) AS best_rank, max(place) AS worst_rank,
    count(*) FILTER (place = 1) AS peak_years, count(*) FILTER (place = 12) AS trough_years,
    CASE WHEN complete_years >= 2 AND peak_years = complete_years THEN 'peak'
        WHEN complete_years >= 2 AND trough_years = complete_years THEN 'trough'
        ELSE 'none' END AS pattern
FROM ranked
GROUP BY area_id, measure, month
