SELECT area_id, count(*) AS slots, avg(consumption) AS avg_consumption,
    avg(production) AS avg_production, avg(production - consumption) AS avg_surplus,
    100 * sum(production) / sum(consumption) AS self_sufficiency_pct
FROM $paired_slots
GROUP BY ALL
