-- Later deliveries of a trading day, a UTC day or more after its first and at least half as large.
WITH per AS (
    SELECT Date, fetched_at, count(*) AS rows,
        CAST(floor(epoch_us(fetched_at) / 86400000000) AS BIGINT) AS utc_day
    FROM daily_bars
    GROUP BY Date, fetched_at
),
first AS (
    SELECT Date, arg_min(fetched_at, fetched_at) AS f_at, arg_min(rows, fetched_at) AS f_rows,
        arg_min(utc_day, fetched_at) AS f_day
    FROM per
    GROUP BY Date
)
SELECT p.Date, p.fetched_at, p.rows, CAST(p.utc_day - f.f_day AS INTEGER) AS lag_days
FROM per p JOIN first f ON f.Date = p.Date
WHERE p.fetched_at <> f.f_at AND p.utc_day - f.f_day >= 1 AND p.rows * 2 >= f.f_rows
