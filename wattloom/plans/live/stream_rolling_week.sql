SELECT *, avg(daily_mean) OVER week AS mean_7d, (count(*) OVER week)::INTEGER AS days_in_window
FROM (
    SELECT area_id, series, timezone('Europe/Helsinki', timezone('UTC', ts_utc))::DATE AS local_date,
        count(*) AS readings, avg(value) AS daily_mean
    FROM $last_messages
    WHERE value > 0
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY area_id, series ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)
