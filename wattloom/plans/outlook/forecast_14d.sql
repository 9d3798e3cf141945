SELECT area_id, series, horizon, local_date + horizon AS forecast_date,
    if(years_used > 0, 'seasonal', 'drift') AS method, years_used, forecast
FROM $forecasts_from_every_date
WHERE is_last
