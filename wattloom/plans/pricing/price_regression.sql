-- Solved through the pairwise correlations, that is, in standardised form.
WITH dates AS (
    SELECT area_id, local_date, 100 * sum(production) / sum(consumption) AS s,
        100 * sum(wind) / sum(consumption) AS w
    FROM $paired_slots
    WHERE wind IS NOT NULL
    GROUP BY ALL
), moments AS (
    SELECT area_id, count(*) AS days, avg(s) AS mean_s, avg(w) AS mean_w, avg(price) AS mean_price,
        stddev(price) / stddev(s) AS scale_s, stddev(price) / stddev(w) AS scale_w,
        corr(s, price) AS sp, corr(w, price) AS wp,
        CASE WHEN least(max(s) - min(s), max(w) - min(w), max(price) - min(price)) >= 1e-6
            AND corr(s, w) ^ 2 <= 0.9999 THEN corr(s, w) END AS sw,
        (sp - wp * sw) / (1 - sw ^ 2) AS beta_s, (wp - sp * sw) / (1 - sw ^ 2) AS beta_w
    FROM dates
    JOIN grid_areas USING (area_id)
    JOIN $daily_mean_prices USING (zone_id, local_date)
    GROUP BY area_id
)
SELECT area_id, days, mean_price - beta_s * scale_s * mean_s - beta_w * scale_w * mean_w AS intercept,
    beta_s * scale_s AS sufficiency_coef, beta_w * scale_w AS wind_coef,
    beta_s * sp + beta_w * wp AS r_squared
FROM moments
WHERE days >= 10
