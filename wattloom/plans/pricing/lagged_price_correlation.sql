WITH leads AS (
    SELECT area_id, zone_id, local_date, 100 * sum(production) / sum(consumption) AS pct,
        unnest(range(15))::INTEGER AS lead_days
    FROM $paired_slots
    JOIN grid_areas USING (area_id)
    GROUP BY area_id, zone_id, local_date
)
SELECT area_id, lead_days, count(*) AS days,
    CASE WHEN max(pct) - min(pct) >= 1e-6 AND max(price) - min(price) >= 1e-6
        THEN corr(pct, price) END AS correlation
FROM leads l
JOIN $daily_mean_prices p ON p.zone_id = l.zone_id AND p.local_date = l.local_date + lead_days
GROUP BY area_id, lead_days
HAVING days >= 3
