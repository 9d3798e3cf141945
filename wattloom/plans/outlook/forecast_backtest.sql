SELECT area_id, series, horizon, count(*) AS origins, avg(abs(forecast - actual)) AS mae,
    avg(forecast - actual) AS bias, avg(abs(r - actual)) AS flat_mae
FROM $forecasts_from_every_date
WHERE actual IS NOT NULL
GROUP BY ALL
