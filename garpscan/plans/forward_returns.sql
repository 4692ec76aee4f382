-- Return of each default-run match from its price to the close 20 market days after the snapshot.
WITH {backtest_metrics},
ordered AS (
    SELECT c.run_id FROM checks c JOIN runs r ON r.run_id = c.run_id
    WHERE c.ok AND r.label = 'default'
),
market AS (
    SELECT Date, row_number() OVER (ORDER BY Date) AS n
    FROM (SELECT DISTINCT Date FROM daily_bars WHERE isodow(Date) <= 5)
),
picks AS (
    SELECT DISTINCT m.run_id, m.Code, m.snapshot_date, m.Price AS start_price
    FROM matches m JOIN ordered o ON o.run_id = m.run_id
),
exits AS (
    SELECT p.*, x.Date AS exit_date
    FROM picks p JOIN market s ON s.Date = p.snapshot_date
    LEFT JOIN market x ON x.n = s.n + 20
),
day_closes AS (
    SELECT Date, Code, arg_max_null(C, fetched_at) AS C FROM daily_bars GROUP BY Date, Code
)
SELECT e.run_id, e.Code, e.start_price, e.exit_date,
    CASE WHEN regexp_matches(c.C, '{num}') THEN TRY_CAST(trim(c.C) AS DOUBLE) END AS exit_price,
    CASE WHEN regexp_matches(c.C, '{num}') AND e.start_price <> 0
         THEN TRY_CAST(trim(c.C) AS DOUBLE) / e.start_price - 1 END AS ret
FROM exits e LEFT JOIN day_closes c ON c.Date = e.exit_date AND c.Code = e.Code
