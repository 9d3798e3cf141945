SELECT area_id, period,
    first(label ORDER BY round(pct, 6), label) AS lowest_month,
    first(pct ORDER BY round(pct, 6), label) AS lowest_pct,
    first(label ORDER BY round(price, 6) DESC, label) FILTER (price IS NOT NULL) AS dearest_month,
    first(price ORDER BY round(price, 6) DESC, label) FILTER (price IS NOT NULL) AS highest_price,
    lowest_month = dearest_month AS same_month
FROM (
    SELECT area_id, unnest([year::VARCHAR, 'all']) AS period, year * 100 + month AS label,
        self_sufficiency_pct AS pct, avg_price_eur_mwh AS price
    FROM $price_overlay
)
GROUP BY area_id, period
