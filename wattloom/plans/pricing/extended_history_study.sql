WITH slots AS $merged_slots, balance AS (
    SELECT area_id, year, month, 100 * sum(production) / sum(consumption) AS pct
    FROM $pair_stage
    GROUP BY ALL
), prices AS (
    SELECT zone_id, year(opens) AS year, month(opens) AS month, max(ts_utc) < opens AS spills,
        if(spills, NULL, avg(price)) AS mean_price
    FROM (SELECT *, date_trunc('month', ts_local)::TIMESTAMP AS opens FROM $last_price_lines)
    GROUP BY zone_id, opens
), priced AS (
    FROM balance LEFT JOIN grid_areas USING (area_id) LEFT JOIN prices USING (zone_id, year, month)
), years AS (
    SELECT area_id, year, count(*) AS months, count(mean_price) AS priced_months,
        count(*) FILTER (spills) AS spill_over_months
    FROM priced
    GROUP BY ALL
), links AS (
    SELECT area_id, y.year, p.year = y.year AS is_own, corr(pct, mean_price) AS link
    FROM years y
    JOIN priced p USING (area_id)
    WHERE mean_price IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND max(pct) - min(pct) >= 1e-6 AND max(mean_price) - min(mean_price) >= 1e-6
)
SELECT years.*, max(link) FILTER (is_own) AS correlation,
    max(link) FILTER (NOT is_own) AS other_years_correlation
FROM years
LEFT JOIN links USING (area_id, year)
GROUP BY ALL
