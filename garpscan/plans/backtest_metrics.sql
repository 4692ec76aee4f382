-- Common table expressions: per-company metrics at every as_of of screen_runs.
runs AS (
    SELECT *, CAST(as_of - INTERVAL {lag} DAY AS DATE) AS e FROM screen_runs
),
asofs AS (
    SELECT DISTINCT as_of, e FROM runs
),
window_rows AS (
    SELECT a.as_of,
        count(*) FILTER (WHERE f.DiscDate BETWEEN a.e - 30 AND a.e - 1) AS now_rows,
        count(*) FILTER (WHERE f.DiscDate BETWEEN a.e - 395 AND a.e - 366) AS prev_rows
    FROM asofs a JOIN fin_summary f
      ON (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
    WHERE isodow(f.DiscDate) <= 5
    GROUP BY a.as_of
),
filings AS (
    SELECT a.as_of,
        CASE WHEN f.DiscDate BETWEEN a.e - 30 AND a.e - 1 THEN 'now' ELSE 'prev' END AS period,
        f.Code, f.DiscDate, f.seq,
        {parse:Sales}, {parse:OP}, {parse:EPS}, {parse:BPS}
    FROM asofs a JOIN fin_summary f
      ON (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
    WHERE f.Code IS NOT NULL AND isodow(f.DiscDate) <= 5
),
latest AS (
    SELECT as_of, period, Code,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
        arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS
    FROM filings
    GROUP BY as_of, period, Code
),
snap AS (
    SELECT a.as_of, max(b.Date) AS d
    FROM asofs a JOIN daily_bars b ON b.Date BETWEEN a.e - 29 AND a.e
    WHERE isodow(b.Date) <= 5
    GROUP BY a.as_of
),
snap_rows AS (
    SELECT s.as_of, s.d AS snapshot_date, count(*) AS snapshot_rows
    FROM snap s JOIN daily_bars b ON b.Date = s.d
    GROUP BY s.as_of, s.d
),
closes AS (
    SELECT s.as_of, s.d AS snapshot_date, b.Code, arg_max_null(b.C, b.fetched_at) AS C
    FROM snap s JOIN daily_bars b ON b.Date = s.d
    GROUP BY s.as_of, s.d, b.Code
),
prices AS (
    SELECT as_of, snapshot_date, Code, {parse:C} FROM closes
),
checks AS (
    SELECT r.run_id, r.as_of,
        coalesce(w.now_rows, 0) AS now_rows, coalesce(w.prev_rows, 0) AS prev_rows,
        s.snapshot_date, coalesce(s.snapshot_rows, 0) AS snapshot_rows,
        coalesce(w.now_rows, 0) > 0 AND coalesce(w.prev_rows, 0) > 0 AND coalesce(s.snapshot_rows, 0) > 0 AS ok
    FROM runs r
    LEFT JOIN window_rows w ON w.as_of = r.as_of
    LEFT JOIN snap_rows s ON s.as_of = r.as_of
),
joined AS (
    SELECT n.as_of, n.Code, n.EPS, n.BPS, n.Sales AS Sales_now, p.Sales AS Sales_prev,
           n.OP AS OP_now, p.OP AS OP_prev, pr.C AS Price, pr.snapshot_date
    FROM latest n
    LEFT JOIN latest p ON p.period = 'prev' AND p.Code = n.Code AND p.as_of = n.as_of
    LEFT JOIN prices pr ON pr.Code = n.Code AND pr.as_of = n.as_of
    WHERE n.period = 'now'
),
ratios AS (
    SELECT *,
        {div:Price:EPS} AS PER,
        {div:Price:BPS} AS PBR,
        {div:EPS:BPS} * 100 AS ROE,
        {div:(Sales_now - Sales_prev):abs(Sales_prev)} * 100 AS Sales_growth,
        {div:(OP_now - OP_prev):abs(OP_prev)} * 100 AS OP_growth
    FROM joined
),
matches AS (
    SELECT r.run_id, c.snapshot_date, m.Code, li.CoName AS CompanyName, m.Price, m.PER, m.PBR, m.ROE,
        m.Sales_growth, m.OP_growth, r.as_of, r.label
    FROM runs r
    JOIN checks c ON c.run_id = r.run_id AND c.ok
    JOIN ratios m ON m.as_of = r.as_of
    LEFT JOIN listed_info li ON li.Code = m.Code
    WHERE m.PER > 0 AND m.PER <= r.per_max AND m.PBR > 0 AND m.PBR <= r.pbr_max
      AND m.ROE >= r.roe_min AND m.Sales_growth >= r.sales_growth_min AND m.OP_growth >= r.op_growth_min
)
