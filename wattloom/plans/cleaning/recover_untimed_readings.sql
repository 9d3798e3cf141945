WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, series, file_name ORDER BY line_no) AS p,
        if(ts_utc IS NULL, NULL, {'p': p, 'us': epoch_us(ts_utc)}) AS timed
    FROM $typed_meter_lines
), untimed AS (
    SELECT *, lag(timed IGNORE NULLS) OVER along AS a, lead(timed IGNORE NULLS) OVER along AS b
    FROM numbered
    WINDOW along AS (PARTITION BY area_id, series, file_name ORDER BY line_no)
    QUALIFY ts_utc IS NULL AND value > 0
), placed AS (
    SELECT area_id, file_name, line_no, series, value,
        CASE WHEN abs(b.us - a.us) = (b.p - a.p) * 900000000
            THEN make_timestamp(a.us + (b.us - a.us) // (b.p - a.p) * (p - a.p)) END AS ts_utc
    FROM untimed
)
SELECT placed.*,
    CASE WHEN ts_utc IS NULL THEN 'unplaced'
        WHEN kept.value IS NOT NULL THEN 'covered'
        WHEN row_number() OVER (
            PARTITION BY area_id, series, ts_utc ORDER BY file_name DESC, line_no DESC) > 1
            THEN 'superseded'
        ELSE 'recovered' END AS status,
    clean.value AS clean_value
FROM placed
LEFT JOIN $last_meter_lines kept USING (area_id, series, ts_utc)
LEFT JOIN $meter_slots clean USING (area_id, series, ts_utc)
