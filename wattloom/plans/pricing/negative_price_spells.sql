SELECT zone_id, min(ts_utc) AS first_hour, max(ts_utc) AS last_hour, count(*) AS spell_hours,
    count(*) FILTER (price < 0) AS negative_hours, min(price) AS min_price, avg(price) AS avg_price
FROM (
    SELECT *,
        epoch_us(ts_utc) // 3600000000 - row_number() OVER (PARTITION BY zone_id ORDER BY ts_utc) AS run
    FROM $last_price_lines
    WHERE price <= 0 AND ts_utc = date_trunc('hour', ts_utc)
)
GROUP BY zone_id, run
