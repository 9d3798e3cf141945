SELECT area_id, hour(ts_local)::INTEGER AS hour, count(*) AS slots,
    avg(consumption) AS avg_consumption, avg(production) AS avg_production
FROM $paired_slots
GROUP BY ALL
