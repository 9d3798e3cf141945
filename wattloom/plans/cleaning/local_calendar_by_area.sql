WITH zones AS (
    SELECT area_id, time_zone AS own_zone
    FROM grid_areas
    WHERE time_zone LIKE '%/%' AND time_zone IN (SELECT name FROM pg_timezone_names())
)
SELECT area_id, ts_utc, coalesce(own_zone, 'Europe/Helsinki') AS time_zone,
    timezone(time_zone, timezone('UTC', ts_utc)) AS ts_local, ts_local::DATE AS local_date,
    year(ts_local)::INTEGER AS year, month(ts_local)::INTEGER AS month,
    strftime(ts_local, '%b') AS month_name, strftime(ts_local, '%m-%Y') AS month_year,
    strftime(ts_local, '%Y%m')::INTEGER AS month_year_sort,
    day(ts_local)::INTEGER AS day, hour(ts_local)::INTEGER AS hour
FROM (SELECT DISTINCT area_id, ts_utc FROM $typed_meter_lines WHERE ts_utc IS NOT NULL)
LEFT JOIN zones USING (area_id)
