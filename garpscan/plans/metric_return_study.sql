-- Mean later returns per metric and quintile of its values within each default run.
WITH {backtest_metrics},
days AS (
    SELECT Date, row_number() OVER (ORDER BY Date) AS n FROM (SELECT DISTINCT Date FROM daily_bars WHERE isodow(Date) <= 5)
),
exits AS (
    SELECT s.Date AS snapshot_date, x.Date AS exit_date FROM days s JOIN days x ON x.n = s.n + 20
),
exit_text AS (
    SELECT Date, Code, arg_max_null(C, fetched_at) AS C FROM daily_bars WHERE Date IN (SELECT exit_date FROM exits)
    GROUP BY Date, Code
),
exit_closes AS (
    SELECT Date, Code, {parse:C} FROM exit_text
),
returned AS (
    SELECT r.run_id, m.*, CASE WHEN m.Price <> 0 THEN x.C / m.Price - 1 END AS ret
    FROM runs r JOIN checks c ON c.run_id = r.run_id AND c.now_rows > 0 AND c.snapshot_rows > 0
    JOIN ratios m ON m.as_of = r.as_of
    JOIN exits e ON e.snapshot_date = c.snapshot_date
    JOIN exit_closes x ON x.Date = e.exit_date AND x.Code = m.Code
    WHERE r.label = 'default'
),
long AS (
    SELECT run_id, ret, unnest([{'metric': 'PER', 'v': PER}, {'metric': 'PBR', 'v': PBR}, {'metric': 'ROE', 'v': ROE},
        {'metric': 'Sales_growth', 'v': Sales_growth}, {'metric': 'OP_growth', 'v': OP_growth}], recursive := true)
    FROM returned WHERE isfinite(ret)
),
ranked AS (
    SELECT *, 1 + (5 * (rank() OVER (PARTITION BY run_id, metric ORDER BY v) - 1)) // count(*) OVER (PARTITION BY run_id, metric) AS quintile,
        avg(ret) OVER (PARTITION BY run_id, metric) AS all_ret
    FROM long WHERE isfinite(v) AND (v > 0 OR metric NOT IN ('PER', 'PBR'))
),
per_run AS (
    SELECT metric, quintile, run_id, count(*) AS n, avg(ret) AS ret, any_value(all_ret) AS all_ret FROM ranked GROUP BY ALL
)
SELECT metric, CAST(quintile AS INTEGER) AS quintile, count(*) AS runs, CAST(sum(n) AS BIGINT) AS companies,
    avg(ret) AS mean_ret, avg(ret - all_ret) AS mean_excess
FROM per_run GROUP BY metric, quintile
