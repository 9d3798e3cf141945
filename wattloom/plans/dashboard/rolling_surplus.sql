SELECT area_id, local_date, daily_surplus, avg(daily_surplus) OVER week AS surplus_7d,
    100 * sum(supply) OVER week / sum(demand) OVER week AS sufficiency_7d_pct,
    (count(*) OVER week)::INTEGER AS days_in_window
FROM (
    SELECT area_id, local_date, avg(production - consumption) AS daily_surplus,
        avg(consumption) AS demand, avg(production) AS supply
    FROM $paired_slots
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY area_id ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)
