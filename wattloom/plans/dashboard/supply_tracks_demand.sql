SELECT area_id, count(*) AS days,
    CASE WHEN max(daily_consumption) - min(daily_consumption) >= 1e-6
        AND max(daily_production) - min(daily_production) >= 1e-6
        THEN corr(daily_consumption, daily_production) END AS correlation
FROM $rolling_supply_demand
GROUP BY area_id
