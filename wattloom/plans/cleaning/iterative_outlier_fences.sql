WITH RECURSIVE tests AS (
    SELECT area_id, series, count(*) AS start_count, 0 AS rounds, list(value) AS remaining,
        NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence, false AS settled
    FROM $last_meter_lines
    WHERE ts_utc IS NOT NULL AND value > 0
    GROUP BY area_id, series
    UNION ALL
    SELECT area_id, series, start_count, rounds + 1,
        [v FOR v IN remaining IF v BETWEEN low - 1e-9 AND high + 1e-9], low, high,
        list_min(remaining) >= low - 1e-9 AND list_max(remaining) <= high + 1e-9
    FROM (
        SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
            list_aggregate(remaining, 'quantile_cont', 0.75) AS q3,
            q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
        FROM tests
        WHERE NOT settled
    )
)
SELECT area_id, series, start_count, rounds, start_count - len(remaining) AS removed_count,
    lower_fence, upper_fence
FROM tests
WHERE settled
