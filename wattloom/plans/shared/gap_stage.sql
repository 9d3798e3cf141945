-- Checks each file of the enclosing statement's lines against its own grid.
WITH files AS (
    SELECT owner, series, file_name, step, count(*) AS row_count,
        min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
    FROM lines
    GROUP BY ALL
), grid AS (
    SELECT owner, series, file_name, unnest(generate_series(first_ts, last_ts, step)) AS ts_utc
    FROM files
), counted AS (
    SELECT owner, series, file_name, count(*) AS expected, count(*) - count(seen) AS missing
    FROM grid
    LEFT JOIN (SELECT DISTINCT owner, series, file_name, ts_utc, true AS seen FROM lines)
        USING (owner, series, file_name, ts_utc)
    GROUP BY ALL
)
SELECT owner, series, file_name, row_count, first_ts, last_ts,
    coalesce(expected, 0) AS expected_rows, coalesce(missing, 0) AS missing_intervals
FROM files
LEFT JOIN counted USING (owner, series, file_name)
