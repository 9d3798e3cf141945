SELECT area_id, if(isodow(local_date) > 5, 'weekend', 'weekday') AS day_type, count(*) AS slots,
    avg(consumption) AS avg_consumption, avg(production) AS avg_production
FROM $paired_slots
GROUP BY ALL
