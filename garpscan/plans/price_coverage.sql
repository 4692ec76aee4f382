-- Per trading day: companies, usable closes, blank closes and distinct deliveries.
WITH latest AS (
    SELECT Date, Code, arg_max_null(C, fetched_at) AS C
    FROM daily_bars GROUP BY Date, Code
),
per_day AS (
    SELECT Date, count(*) AS codes,
        count(*) FILTER (WHERE regexp_matches(C, '{num}')) AS priced,
        count(*) FILTER (WHERE C IS NULL OR C = '') AS blank
    FROM latest GROUP BY Date
),
deliveries AS (
    SELECT Date, count(DISTINCT fetched_at) AS deliveries FROM daily_bars GROUP BY Date
)
SELECT p.Date, p.codes, p.priced, p.blank, d.deliveries
FROM per_day p JOIN deliveries d ON d.Date = p.Date
