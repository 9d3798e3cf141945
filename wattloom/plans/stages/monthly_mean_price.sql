SELECT zone_id, year(opens)::INTEGER AS year, month(opens)::INTEGER AS month,
    count(price) AS priced_hours, avg(price) AS avg_price_eur_mwh,
    date_diff('minute', timezone('Europe/Helsinki', opens),
        timezone('Europe/Helsinki', opens + INTERVAL 1 MONTH)) // 60 AS hours_in_month
FROM (SELECT *, date_trunc('month', ts_local)::TIMESTAMP AS opens FROM $last_price_lines)
GROUP BY zone_id, opens
