SELECT area_id, year, count(*) FILTER (direction = 'inverse') AS inverse_months,
    count(*) FILTER (direction = 'same') AS same_months,
    count(*) FILTER (direction = 'flat') AS flat_months,
    count(*) FILTER (direction IS NULL) AS unknown_months,
    100 * inverse_months / nullif(inverse_months + same_months + flat_months, 0) AS inverse_pct
FROM $import_dependency_study
GROUP BY area_id, year
