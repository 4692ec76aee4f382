-- The screen at {as_of} with growth against the same fiscal period of the year before.
WITH {screen_metrics},
past AS (
    SELECT f.Code, f.DiscDate, f.seq, f.CurPerType AS type, date_trunc('month', {day:f.CurPerEn}) AS month,
        f.DiscDate >= a.e - 30 AS current, {parse:Sales}, {parse:OP}
    FROM fin_summary f, anchor a
    WHERE f.Code IS NOT NULL AND isodow(f.DiscDate) <= 5 AND f.DiscDate <= a.e - 1
),
supplied AS (
    SELECT Code,
        arg_max({'v': Sales, 't': type, 'm': month}, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS s,
        arg_max({'v': OP, 't': type, 'm': month}, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS o
    FROM past WHERE current
    GROUP BY Code
),
totals AS (
    SELECT Code, type, month,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP
    FROM past
    GROUP BY ALL
),
aligned AS (
    SELECT r.Code, r.Price, r.PER, r.PBR, r.ROE,
        {div:(u.s.v - x.Sales):abs(x.Sales)} * 100 AS Sales_growth,
        {div:(u.o.v - y.OP):abs(y.OP)} * 100 AS OP_growth
    FROM ratios r
    JOIN supplied u ON u.Code = r.Code
    JOIN totals x ON x.Code = r.Code AND x.type = u.s.t AND x.month = u.s.m - INTERVAL 12 MONTH
    JOIN totals y ON y.Code = r.Code AND y.type = u.o.t AND y.month = u.o.m - INTERVAL 12 MONTH
)
SELECT r.Code, m.CoName AS CompanyName, r.Price, r.PER, r.PBR, r.ROE, r.Sales_growth, r.OP_growth
FROM aligned r
LEFT JOIN listed_info m ON m.Code = r.Code
WHERE r.PER > 0 AND r.PER <= 20 AND r.PBR > 0 AND r.PBR <= 3 AND r.ROE >= 10
  AND r.Sales_growth >= 10 AND r.OP_growth >= 10
ORDER BY r.Code, CompanyName NULLS FIRST
