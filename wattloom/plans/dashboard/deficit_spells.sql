SELECT area_id, min(ts_utc) AS first_slot, max(ts_utc) AS last_slot, count(*) AS slots,
    0.25 * sum(shortfall) AS deficit_mwh, max(shortfall) AS peak_deficit
FROM (
    SELECT *, consumption - production AS shortfall,
        epoch_us(ts_utc) - 900000000 * row_number() OVER (PARTITION BY area_id ORDER BY ts_utc) AS run
    FROM $paired_slots
    WHERE consumption - production > 1e-6
)
GROUP BY area_id, run
