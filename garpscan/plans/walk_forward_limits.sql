-- Per month of default runs: the grid point with the best known past return, and its return in that month.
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
    SELECT r.run_id, CAST(date_trunc('month', r.as_of) AS DATE) AS month, m.*, e.exit_date,
        CASE WHEN m.Price <> 0 THEN x.C / m.Price - 1 END AS ret
    FROM runs r JOIN checks c ON c.run_id = r.run_id AND c.now_rows > 0 AND c.snapshot_rows > 0
    JOIN ratios m ON m.as_of = r.as_of
    LEFT JOIN exits e ON e.snapshot_date = c.snapshot_date
    LEFT JOIN exit_closes x ON x.Date = e.exit_date AND x.Code = m.Code
    WHERE r.label = 'default'
),
months AS (
    SELECT month, min(as_of) - 90 AS seen_to FROM returned GROUP BY month
),
grid AS (
    SELECT CAST(p AS DOUBLE) AS per_max, CAST(b AS DOUBLE) AS pbr_max, CAST(r AS DOUBLE) AS roe_min, CAST(g AS DOUBLE) AS growth_min
    FROM (VALUES (10), (15), (20), (25), (30)) x1(p), (VALUES (1), (2), (3), (4)) x2(b),
         (VALUES (5), (8), (10), (12), (15)) x3(r), (VALUES (0), (5), (10), (15), (20)) x4(g)
),
passed AS (
    SELECT g.*, m.month, m.as_of, m.exit_date, m.ret
    FROM grid g JOIN returned m
      ON m.PER > 0 AND m.PER <= g.per_max AND m.PBR > 0 AND m.PBR <= g.pbr_max
     AND m.ROE >= g.roe_min AND m.Sales_growth >= g.growth_min AND m.OP_growth >= g.growth_min
    WHERE isfinite(m.ret)
),
trained AS (
    SELECT t.month, p.per_max, p.pbr_max, p.roe_min, p.growth_min, avg(p.ret) AS train_ret
    FROM months t JOIN passed p ON p.month < t.month AND p.exit_date <= t.seen_to
    GROUP BY ALL HAVING count(*) >= 30
),
chosen AS (
    SELECT DISTINCT ON (month) *
    FROM (SELECT *, max(train_ret) OVER (PARTITION BY month) AS best FROM trained)
    WHERE train_ret >= best - 1e-9
    ORDER BY month, per_max, pbr_max, roe_min DESC, growth_min DESC
),
earned AS (
    SELECT month, per_max, pbr_max, roe_min, growth_min, count(*) AS matches, avg(ret) AS ret FROM passed GROUP BY ALL
)
SELECT t.month, c.per_max, c.pbr_max, c.roe_min, c.growth_min, c.train_ret,
    CASE WHEN c.month IS NOT NULL THEN coalesce(e.matches, 0) END AS matches, e.ret, d.ret AS default_ret
FROM months t
LEFT JOIN chosen c ON c.month = t.month
LEFT JOIN earned e ON e.month = c.month AND e.per_max = c.per_max AND e.pbr_max = c.pbr_max
    AND e.roe_min = c.roe_min AND e.growth_min = c.growth_min
LEFT JOIN earned d ON d.month = t.month AND d.per_max = 20 AND d.pbr_max = 3 AND d.roe_min = 10 AND d.growth_min = 10
