SELECT area_id, month, strftime(local_date, '%b') AS month_name, count(DISTINCT year) AS years,
    count(*) AS slots, avg(consumption) AS avg_consumption,
    100 * sum(production) / sum(consumption) AS self_sufficiency_pct
FROM $paired_slots
GROUP BY ALL
