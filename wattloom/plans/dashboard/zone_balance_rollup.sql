WITH zoned AS (
    FROM $paired_slots JOIN grid_areas USING (area_id) WHERE zone_id IS NOT NULL
), netted AS (
    SELECT zone_id, local_date, 0.25 * sum(greatest(shortfall, 0)) AS net_deficit_mwh
    FROM (
        SELECT zone_id, local_date, ts_utc, sum(consumption - production) AS shortfall
        FROM zoned
        GROUP BY ALL
    )
    GROUP BY ALL
)
FROM (
    SELECT zone_id, local_date, count(DISTINCT area_id) AS areas,
        0.25 * sum(consumption) AS consumption_mwh, 0.25 * sum(production) AS production_mwh,
        100 * sum(production) / sum(consumption) AS self_sufficiency_pct,
        0.25 * sum(greatest(consumption - production, 0)) AS gross_deficit_mwh
    FROM zoned
    GROUP BY ALL
)
JOIN netted USING (zone_id, local_date)
