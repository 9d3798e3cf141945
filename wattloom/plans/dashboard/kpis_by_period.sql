SELECT area_id, period, grain, count(*) AS slots, avg(consumption) AS avg_consumption,
    avg(production) AS avg_production, avg(production - consumption) AS avg_surplus,
    100 * sum(production) / sum(consumption) AS self_sufficiency_pct
FROM (
    SELECT *, unnest([strftime(ts_local, '%Y-%m'), strftime(ts_local, '%Y'), 'all']) AS period,
        unnest(['month', 'year', 'all']) AS grain
    FROM $paired_slots
)
GROUP BY ALL
