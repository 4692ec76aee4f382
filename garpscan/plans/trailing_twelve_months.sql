-- Single-quarter and trailing-twelve-month figures of every reported period.
WITH filed AS (
    SELECT Code, DiscDate, seq, CurPerType,
        list_position(['1Q', '2Q', '3Q', 'FY'], CurPerType) AS q,
        date_trunc('month', {day:CurPerEn}) AS month,
        {parse:Sales}, {parse:OP}, {parse:NP}, {parse:EPS}
    FROM fin_summary
    WHERE Code IS NOT NULL AND DiscDate IS NOT NULL
),
totals AS (
    SELECT Code, CurPerType, q, month,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(NP, {'d': DiscDate, 's': seq}) FILTER (WHERE NP IS NOT NULL) AS NP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS
    FROM filed
    WHERE q > 0 AND month IS NOT NULL
    GROUP BY ALL
),
lined_up AS (
    SELECT t.Code, t.CurPerType, last_day(t.month) AS period_end, t.q,
        unnest([
            {'m': 'Sales', 'own': t.Sales, 'b': b.Sales, 'l': l.Sales, 'y': y.Sales},
            {'m': 'OP', 'own': t.OP, 'b': b.OP, 'l': l.OP, 'y': y.OP},
            {'m': 'NP', 'own': t.NP, 'b': b.NP, 'l': l.NP, 'y': y.NP},
            {'m': 'EPS', 'own': t.EPS, 'b': b.EPS, 'l': l.EPS, 'y': y.EPS}
        ], recursive := true)
    FROM totals t
    LEFT JOIN totals b ON b.Code = t.Code AND b.q = t.q - 1 AND b.month = t.month - INTERVAL 3 MONTH
    LEFT JOIN totals l ON l.Code = t.Code AND l.q = t.q AND l.month = t.month - INTERVAL 12 MONTH
    LEFT JOIN totals y ON y.Code = t.Code AND y.q = 4 AND y.month = t.month - INTERVAL (3 * t.q) MONTH
    WHERE coalesce(t.Sales, t.OP, t.NP, t.EPS) IS NOT NULL
),
figures AS (
    SELECT *, CASE WHEN q = 1 THEN own ELSE own - b END AS quarter, CASE WHEN q = 4 THEN own ELSE own + (y - l) END AS ttm
    FROM lined_up
)
SELECT Code, CurPerType, period_end,
    max(quarter) FILTER (WHERE m = 'Sales' AND NOT isnan(quarter)) AS Sales_quarter,
    max(ttm) FILTER (WHERE m = 'Sales' AND NOT isnan(ttm)) AS Sales_ttm,
    max(quarter) FILTER (WHERE m = 'OP' AND NOT isnan(quarter)) AS OP_quarter,
    max(ttm) FILTER (WHERE m = 'OP' AND NOT isnan(ttm)) AS OP_ttm,
    max(quarter) FILTER (WHERE m = 'NP' AND NOT isnan(quarter)) AS NP_quarter,
    max(ttm) FILTER (WHERE m = 'NP' AND NOT isnan(ttm)) AS NP_ttm,
    max(quarter) FILTER (WHERE m = 'EPS' AND NOT isnan(quarter)) AS EPS_quarter,
    max(ttm) FILTER (WHERE m = 'EPS' AND NOT isnan(ttm)) AS EPS_ttm
FROM figures
GROUP BY Code, CurPerType, period_end
