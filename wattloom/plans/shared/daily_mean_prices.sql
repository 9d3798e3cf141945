SELECT zone_id, ts_local::DATE AS local_date, avg(price) AS price
FROM $last_price_lines
WHERE price IS NOT NULL
GROUP BY ALL
