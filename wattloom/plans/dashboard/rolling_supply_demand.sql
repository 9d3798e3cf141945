SELECT *, avg(daily_consumption) OVER week AS consumption_7d,
    avg(daily_production) OVER week AS production_7d,
    (count(*) OVER week)::INTEGER AS days_in_window
FROM (
    SELECT area_id, local_date, avg(consumption) AS daily_consumption,
        avg(production) AS daily_production
    FROM $paired_slots
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY area_id ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)
