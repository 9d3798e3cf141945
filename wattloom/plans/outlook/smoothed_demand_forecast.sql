WITH RECURSIVE history AS (
    SELECT area_id, list(daily_consumption ORDER BY local_date) AS demand,
        list(isodow(local_date) ORDER BY local_date) AS weekdays,
        max(local_date) AS last_date, count(*) AS history_days
    FROM $rolling_supply_demand
    GROUP BY area_id
), fit AS (
    SELECT area_id, 1 AS seen, demand[1] AS level, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS terms
    FROM history
    UNION ALL
    SELECT area_id, seen + 1, level + 0.3 * miss,
        [terms[d] + if(d = weekday, 0.1 * miss, 0) FOR d IN range(1, 8)]
    FROM (
        SELECT fit.*, weekdays[seen + 1] AS weekday,
            demand[seen + 1] - level - terms[weekday] AS miss
        FROM fit
        JOIN history USING (area_id)
        WHERE seen < history_days
    )
)
SELECT area_id, horizon, last_date + horizon AS forecast_date, history_days,
    level + terms[isodow(forecast_date)] AS forecast
FROM fit
JOIN (SELECT *, unnest(range(1, 15))::INTEGER AS horizon FROM history) USING (area_id)
WHERE seen = history_days
