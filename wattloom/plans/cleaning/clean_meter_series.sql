SELECT area_id, series, ts_utc, ts_local, value, is_outlier,
    year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
    strftime(ts_local, '%b') AS month_name, strftime(ts_local, '%m-%Y') AS month_year,
    strftime(ts_local, '%Y%m')::INTEGER AS month_year_sort,
    day(ts_local)::INTEGER AS day, hour(ts_local)::INTEGER AS hour
FROM $meter_slots
