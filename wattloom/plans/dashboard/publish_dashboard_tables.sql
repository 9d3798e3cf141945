WITH datasets (dataset, page) AS (
    VALUES ('balance_kpis', 'overview'), ('weekday_weekend', 'overview'),
        ('rolling_supply_demand', 'overview'), ('hourly_profile', 'patterns'),
        ('seasonal_profile', 'patterns'), ('rolling_surplus', 'patterns'),
        ('year_month_profile', 'trends'), ('mom_self_sufficiency', 'trends'),
        ('price_overlay', 'price'), ('forecast_14d', 'forecast')
), paired AS $paired_slots, sizes AS (
    -- How many rows each dataset has for each area.
    UNPIVOT (
        SELECT area_id, 1 AS balance_kpis, count(DISTINCT isodow(local_date) > 5) AS weekday_weekend,
            count(DISTINCT local_date) AS rolling_supply_demand,
            count(DISTINCT hour(ts_local)) AS hourly_profile,
            count(DISTINCT month) AS seasonal_profile, count(DISTINCT local_date) AS rolling_surplus,
            count(DISTINCT month) FILTER (year BETWEEN 2024 AND 2026) AS year_month_profile,
            count(DISTINCT (year, month)) AS mom_self_sufficiency,
            count(DISTINCT (year, month)) AS price_overlay, 28 AS forecast_14d
        FROM paired
        GROUP BY area_id
    ) ON COLUMNS(* EXCLUDE (area_id)) INTO NAME dataset VALUE n
)
SELECT dataset, page, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 0) AS areas
FROM datasets
LEFT JOIN sizes USING (dataset)
GROUP BY ALL
