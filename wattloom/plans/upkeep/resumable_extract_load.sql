SELECT area_id, file_name, if(pulled_at < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS load_run,
    count(line_no) AS rows_loaded, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM meter_files
LEFT JOIN $typed_meter_lines USING (area_id, file_name)
GROUP BY ALL
