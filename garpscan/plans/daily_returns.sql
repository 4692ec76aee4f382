-- Close-to-close returns per company over weekday dates with bars.
WITH closes AS (
    SELECT Code, Date,
        CASE WHEN regexp_matches(arg_max_null(C, fetched_at), '{num}')
             THEN TRY_CAST(trim(arg_max_null(C, fetched_at)) AS DOUBLE) END AS close
    FROM daily_bars
    WHERE isodow(Date) <= 5
    GROUP BY Code, Date
),
lagged AS (
    SELECT Code, Date, close,
        lag(Date) OVER (PARTITION BY Code ORDER BY Date) AS prev_date,
        lag(close) OVER (PARTITION BY Code ORDER BY Date) AS prev_close
    FROM closes
)
SELECT Code, Date, close, prev_date, prev_close,
    CASE WHEN close IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
         THEN close / prev_close - 1 END AS ret
FROM lagged
