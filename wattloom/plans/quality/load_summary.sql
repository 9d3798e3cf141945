SELECT area_id, series, count(listed) AS listed_files,
    count(*) FILTER (n IS NULL) AS empty_files, count(*) FILTER (listed IS NULL) AS unlisted_files,
    coalesce(sum(n), 0)::BIGINT AS raw_rows, timezone('UTC', max(pulled_at)) AS last_pulled_at
FROM (SELECT *, true AS listed FROM meter_files)
FULL JOIN (SELECT area_id, series, file_name, count(*) AS n FROM meter_readings GROUP BY ALL)
    USING (area_id, series, file_name)
GROUP BY ALL
