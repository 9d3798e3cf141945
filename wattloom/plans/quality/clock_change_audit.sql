WITH dated AS (
    SELECT *, ts_local::DATE AS local_date, epoch_us(ts_utc) % 900000000 = 0 AS on_clock,
        date_diff('minute', timezone('Europe/Helsinki', local_date::TIMESTAMP),
            timezone('Europe/Helsinki', (local_date + 1)::TIMESTAMP)) // 15 AS expected_slots
    FROM $typed_meter_lines
)
SELECT area_id, series, local_date, expected_slots, count(*) AS raw_rows,
    count(DISTINCT ts_utc) FILTER (on_clock) AS observed_slots,
    count(DISTINCT ts_local) FILTER (on_clock) AS distinct_labels,
    observed_slots = expected_slots AS is_complete
FROM dated
WHERE expected_slots <> 96
GROUP BY area_id, series, local_date, expected_slots
