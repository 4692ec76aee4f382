-- Common table expressions: per-company metrics of a screen at {as_of}.
-- A measure is a number only when its text matches the parsing rule; the
-- latest non-null value per company and period wins by (DiscDate, seq).
anchor AS (
    SELECT CAST(DATE '{as_of}' - INTERVAL 90 DAY AS DATE) AS e
),
filings AS (
    SELECT
        CASE WHEN f.DiscDate BETWEEN a.e - 30 AND a.e - 1 THEN 'now' ELSE 'prev' END AS period,
        f.Code, f.DiscDate, f.seq,
        CASE WHEN regexp_matches(f.Sales, '{num}') THEN TRY_CAST(trim(f.Sales) AS DOUBLE) END AS Sales,
        CASE WHEN regexp_matches(f.OP, '{num}') THEN TRY_CAST(trim(f.OP) AS DOUBLE) END AS OP,
        CASE WHEN regexp_matches(f.EPS, '{num}') THEN TRY_CAST(trim(f.EPS) AS DOUBLE) END AS EPS,
        CASE WHEN regexp_matches(f.BPS, '{num}') THEN TRY_CAST(trim(f.BPS) AS DOUBLE) END AS BPS,
        CASE WHEN regexp_matches(f.FSales, '{num}') THEN TRY_CAST(trim(f.FSales) AS DOUBLE) END AS FSales,
        CASE WHEN regexp_matches(f.FOP, '{num}') THEN TRY_CAST(trim(f.FOP) AS DOUBLE) END AS FOP
    FROM fin_summary f, anchor a
    WHERE f.Code IS NOT NULL
      AND isodow(f.DiscDate) <= 5
      AND (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
),
latest AS (
    SELECT period, Code, max(DiscDate) AS last_date,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
        arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS,
        arg_max(FSales, {'d': DiscDate, 's': seq}) FILTER (WHERE FSales IS NOT NULL) AS FSales,
        arg_max(FOP, {'d': DiscDate, 's': seq}) FILTER (WHERE FOP IS NOT NULL) AS FOP
    FROM filings
    GROUP BY period, Code
),
snap AS (
    SELECT max(b.Date) AS d
    FROM daily_bars b, anchor a
    WHERE b.Date BETWEEN a.e - 29 AND a.e AND isodow(b.Date) <= 5
),
closes AS (
    SELECT b.Date AS snapshot_date, b.Code, arg_max_null(b.C, b.fetched_at) AS C
    FROM daily_bars b, snap s
    WHERE b.Date = s.d
    GROUP BY b.Date, b.Code
),
prices AS (
    SELECT snapshot_date, Code,
        CASE WHEN regexp_matches(C, '{num}') THEN TRY_CAST(trim(C) AS DOUBLE) END AS Price
    FROM closes
),
joined AS (
    SELECT n.Code, n.EPS, n.BPS, n.{now_sales} AS Sales_now, p.Sales AS Sales_prev,
           n.{now_op} AS OP_now, p.OP AS OP_prev, pr.Price
    FROM latest n
    LEFT JOIN latest p ON p.period = 'prev' AND p.Code = n.Code
    LEFT JOIN prices pr ON pr.Code = n.Code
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
)
