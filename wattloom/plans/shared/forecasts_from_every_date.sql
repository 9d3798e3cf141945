WITH levels AS $rolling_levels, origins AS (
    SELECT *, first(r) OVER so_far AS first_r, first(local_date) OVER so_far AS first_date,
        lead(local_date) OVER so_far IS NULL AS is_last, unnest(range(1, 15))::INTEGER AS horizon
    FROM levels
    WINDOW so_far AS (PARTITION BY area_id, series ORDER BY local_date)
), steps AS (
    SELECT o.*, later.r AS actual
    FROM origins o
    LEFT JOIN levels later ON later.area_id = o.area_id AND later.series = o.series
        AND later.local_date = o.local_date + o.horizon
), seasons AS (
    SELECT s.area_id, s.series, s.local_date, s.horizon,
        count(*) AS years, avg(past.actual - past.r) AS step
    FROM (
        SELECT *, unnest(range(1, (local_date - first_date) // 364 + 1))::INTEGER AS k FROM steps
    ) s
    JOIN steps past ON past.area_id = s.area_id AND past.series = s.series
        AND past.horizon = s.horizon AND past.local_date = s.local_date - 364 * s.k
    WHERE past.actual IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(years, 0)::INTEGER AS years_used,
    r + coalesce(step, horizon * (r - first_r) / nullif(local_date - first_date, 0), 0) AS forecast
FROM steps
LEFT JOIN seasons USING (area_id, series, local_date, horizon)
