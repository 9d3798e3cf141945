SELECT area_id, year, month, count(*) AS slots, avg(consumption) AS demand,
    100 * sum(production) / sum(consumption) AS self_sufficiency_pct
FROM $paired_slots
GROUP BY ALL
