SELECT area_id, year,
    (row_number() OVER (
        PARTITION BY area_id, year ORDER BY round(consumption, 6) DESC, ts_utc))::INTEGER AS peak_rank,
    ts_utc, consumption, production, 100 * production / consumption AS cover_pct,
    consumption_is_outlier AS is_outlier
FROM $paired_slots
QUALIFY peak_rank <= 10
