WITH slots AS (FROM $meter_slots WHERE value IS NOT NULL), periods AS (
    SELECT area_id, series, strftime(ts_local, '%Y-%m') AS period, 'month' AS grain,
        date_trunc('month', ts_local)::TIMESTAMP AS opens, INTERVAL 1 MONTH AS length,
        count(*) AS slots
    FROM slots
    GROUP BY ALL
    UNION ALL
    SELECT area_id, series, strftime(ts_local, '%Y'), 'year',
        date_trunc('year', ts_local)::TIMESTAMP, INTERVAL 1 YEAR, count(*)
    FROM slots
    GROUP BY ALL
)
SELECT area_id, series, period, grain, slots,
    date_diff('minute', timezone('Europe/Helsinki', opens),
        timezone('Europe/Helsinki', opens + length)) // 15 AS expected_slots,
    100 * slots / expected_slots AS coverage_pct, slots = expected_slots AS is_complete
FROM periods
