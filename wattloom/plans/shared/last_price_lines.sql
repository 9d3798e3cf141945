SELECT zone_id, ts_utc, ts_local, value AS price
FROM $typed_price_lines
WHERE ts_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, ts_utc ORDER BY file_name DESC, line_no DESC) = 1
