-- Reads time_text and value_text of the enclosing statement's raw_cells.
WITH trimmed AS (
    SELECT *, regexp_replace(time_text, '^ +| +\z', '', 'g') AS t,
        regexp_replace(value_text, '^ +| +\z', '', 'g') AS v
    FROM raw_cells
), matched AS (
    SELECT *, regexp_extract(
        t,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?\z',
        ['date', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS f
    FROM trimmed
), typed AS (
    SELECT *,
        CASE WHEN f.date >= '0001' THEN
            TRY_CAST(f.date || ' ' || coalesce(nullif(f.clock, ''), '00:00')
                || coalesce(nullif(f.seconds, ''), ':00') AS TIMESTAMP)
            - to_minutes(coalesce(TRY_CAST(f.sign || f.hours AS INTEGER) * 60
                + TRY_CAST(f.sign || f.minutes AS INTEGER), 0))
        END AS ts_utc,
        CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE)
        END AS value
    FROM matched
)
SELECT * EXCLUDE (t, v, f),
    timezone('Europe/Helsinki', timezone('UTC', ts_utc)) AS ts_local,
    CASE WHEN ts_utc IS NOT NULL THEN 'ok'
        WHEN t IS NULL OR t IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
        ELSE 'junk' END AS time_state,
    CASE WHEN value IS NOT NULL THEN 'ok'
        WHEN v IS NULL OR v IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
        ELSE 'junk' END AS value_state,
    coalesce(regexp_full_match(v, '[+-]?\d+'), false) AS is_whole
FROM typed
