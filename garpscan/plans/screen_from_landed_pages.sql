-- The screen at {as_of} over records of accepted landed pages (filings, bars, master).
WITH {page_verdicts},
anchor AS (
    SELECT CAST(DATE '{as_of}' - INTERVAL 90 DAY AS DATE) AS e
),
fin AS (
    SELECT request_date, attempt, page_no, pos,
        json_extract_string(item, '$.Code') AS Code,
        TRY_CAST(strptime(json_extract_string(item, '$.DiscDate'), '%Y-%m-%d') AS DATE) AS DiscDate,
        json_extract_string(item, '$.Sales') AS Sales,
        json_extract_string(item, '$.OP') AS OP,
        json_extract_string(item, '$.EPS') AS EPS,
        json_extract_string(item, '$.BPS') AS BPS
    FROM accepted_items WHERE endpoint = '/fins/summary'
),
bars AS (
    SELECT fetched_at, json_extract_string(item, '$.Code') AS Code,
        TRY_CAST(strptime(json_extract_string(item, '$.Date'), '%Y-%m-%d') AS DATE) AS Date,
        json_extract_string(item, '$.C') AS C
    FROM accepted_items WHERE endpoint = '/equities/bars/daily'
),
master AS (
    SELECT json_extract_string(item, '$.Code') AS Code, json_extract_string(item, '$.CoName') AS CoName
    FROM accepted_items WHERE endpoint = '/listed/info'
),
filings AS (
    SELECT
        CASE WHEN f.DiscDate BETWEEN a.e - 30 AND a.e - 1 THEN 'now' ELSE 'prev' END AS period,
        f.Code, f.DiscDate, {'r': f.request_date, 'a': f.attempt, 'p': f.page_no, 'o': f.pos} AS seq,
        {parse:Sales}, {parse:OP}, {parse:EPS}, {parse:BPS}
    FROM fin f, anchor a
    WHERE f.Code IS NOT NULL
      AND isodow(f.DiscDate) <= 5
      AND (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
),
latest AS (
    SELECT period, Code,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
        arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS
    FROM filings
    GROUP BY period, Code
),
snap AS (
    SELECT max(b.Date) AS d FROM bars b, anchor a
    WHERE b.Date BETWEEN a.e - 29 AND a.e AND isodow(b.Date) <= 5
),
prices AS (
    SELECT b.Code,
        CASE WHEN regexp_matches(arg_max_null(b.C, b.fetched_at), '{num}')
             THEN TRY_CAST(trim(arg_max_null(b.C, b.fetched_at)) AS DOUBLE) END AS Price
    FROM bars b, snap s WHERE b.Date = s.d GROUP BY b.Code
),
joined AS (
    SELECT n.Code, n.EPS, n.BPS, n.Sales AS Sales_now, p.Sales AS Sales_prev,
           n.OP AS OP_now, p.OP AS OP_prev, pr.Price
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
SELECT r.Code, m.CoName AS CompanyName, r.Price, r.PER, r.PBR, r.ROE, r.Sales_growth, r.OP_growth
FROM ratios r
LEFT JOIN master m ON m.Code = r.Code
WHERE r.PER > 0 AND r.PER <= 20 AND r.PBR > 0 AND r.PBR <= 3 AND r.ROE >= 10
  AND r.Sales_growth >= 10 AND r.OP_growth >= 10
