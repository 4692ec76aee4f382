-- Value of always holding the latest default run's matches, against all companies on the market.
WITH {backtest_metrics},
one_bar AS (
    SELECT Code, Date, arg_max_null(C, fetched_at) AS C FROM daily_bars WHERE isodow(Date) <= 5 GROUP BY Code, Date
),
curated AS (
    SELECT Code, Date, {parse:C} FROM one_bar
),
ordered AS (
    SELECT c.run_id, c.as_of, row_number() OVER (ORDER BY c.as_of, c.run_id) AS idx
    FROM checks c JOIN runs r ON r.run_id = c.run_id
    WHERE c.ok AND r.label = 'default' AND c.as_of <= (SELECT max(Date) FROM curated)
),
asked AS (
    SELECT o.idx, o.as_of, k.Code FROM ordered o, (SELECT DISTINCT Code FROM curated) k
),
at_run AS (
    SELECT a.idx, a.Code, b.C
    FROM asked a ASOF JOIN (SELECT * FROM curated WHERE C > 0 AND isfinite(C)) b ON b.Code = a.Code AND b.Date <= a.as_of
),
changes AS (
    SELECT n.idx, n.Code, n.C / o.C - 1 AS change FROM at_run n JOIN at_run o ON o.Code = n.Code AND o.idx = n.idx - 1
),
held AS (
    SELECT DISTINCT o.idx, m.Code FROM matches m JOIN ordered o ON o.run_id = m.run_id
),
market AS (
    SELECT o.idx, b.Code
    FROM ordered o JOIN curated b ON b.Date = (SELECT max(Date) FROM curated d WHERE d.Date <= o.as_of)
),
rets AS (
    SELECT o.idx, o.run_id, o.as_of, (SELECT count(*) FROM held h WHERE h.idx = o.idx) AS holdings,
        CASE WHEN o.idx > 1 THEN coalesce((SELECT avg(coalesce(c.change, 0)) FROM held h
            LEFT JOIN changes c ON c.Code = h.Code AND c.idx = o.idx WHERE h.idx = o.idx - 1), 0) END AS ret,
        CASE WHEN o.idx > 1 THEN coalesce((SELECT avg(coalesce(c.change, 0)) FROM market h
            LEFT JOIN changes c ON c.Code = h.Code AND c.idx = o.idx WHERE h.idx = o.idx - 1), 0) END AS market_ret
    FROM ordered o
)
SELECT run_id, as_of, holdings, ret, market_ret,
    product(1 + coalesce(ret, 0)) OVER (ORDER BY idx) AS value,
    product(1 + coalesce(market_ret, 0)) OVER (ORDER BY idx) AS market_value
FROM rets
