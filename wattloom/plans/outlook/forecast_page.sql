WITH levels AS (
    SELECT area_id, local_date, unnest(['consumption', 'production']) AS series,
        unnest([daily_consumption, daily_production]) AS daily,
        unnest([consumption_7d, production_7d]) AS actual
    FROM $rolling_supply_demand
), origins AS (
    SELECT area_id, series, local_date AS origin_date,
        0.2 * daily + 0.3 * actual + 0.5 * avg(daily) OVER (
            PARTITION BY area_id, series ORDER BY local_date RANGE INTERVAL 27 DAY PRECEDING
        ) AS expected
    FROM levels
    QUALIFY (max(local_date) OVER (PARTITION BY area_id) - local_date) % 14 = 0
), windows AS (
    SELECT *, origin_date + horizon - unnest(range(7))::INTEGER AS local_date
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS horizon FROM origins)
), forecasts AS (
    SELECT area_id, series, origin_date, horizon, origin_date + horizon AS target,
        avg(if(local_date <= origin_date, daily, expected)) AS forecast
    FROM windows
    LEFT JOIN levels USING (area_id, series, local_date)
    GROUP BY ALL
), points AS (
    SELECT *, 1e-6 + 1.2815515655446 * sqrt(pi() / 2) * coalesce(avg(abs(actual / forecast - 1)) OVER (
        PARTITION BY area_id, series, horizon ORDER BY local_date
        ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING), 0.1) AS reach
    FROM levels
    FULL JOIN (SELECT * RENAME (target AS local_date) FROM forecasts)
        USING (area_id, series, local_date)
)
SELECT area_id, series, local_date, actual, origin_date, forecast,
    forecast * (1 - reach) AS lower_bound, forecast * (1 + reach) AS upper_bound
FROM points
