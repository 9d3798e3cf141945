SELECT area_id, period, if(isodow(local_date) > 5, 'weekend', 'weekday') AS day_type, grain,
    count(*) AS slots, avg(consumption) AS avg_consumption, avg(production) AS avg_production
FROM (
    SELECT *, unnest([strftime(ts_local, '%Y-%m'), strftime(ts_local, '%Y'), 'all']) AS period,
        unnest(['month', 'year', 'all']) AS grain
    FROM $paired_slots
)
GROUP BY ALL
