-- One row per company: its names, filings, last price and the default runs it matched.
WITH {backtest_metrics},
typed AS (
    SELECT DISTINCT ON (seq) seq, Code, DiscDate, DocType, CurPerType, CurPerEn,
        {parse:Sales}, {parse:OP}, {parse:NP}, {parse:EPS}, {parse:BPS}, {parse:FSales}, {parse:FOP}
    FROM fin_summary
),
filed AS (
    SELECT Code, list({'seq': seq, 'DiscDate': DiscDate, 'DocType': DocType, 'CurPerType': CurPerType, 'CurPerEn': CurPerEn,
        'Sales': Sales, 'OP': OP, 'NP': NP, 'EPS': EPS, 'BPS': BPS, 'FSales': FSales, 'FOP': FOP}
        ORDER BY DiscDate NULLS LAST, seq) AS filings
    FROM typed GROUP BY Code
),
one_bar AS (
    SELECT Code, Date, arg_max_null(C, fetched_at) AS C FROM daily_bars WHERE isodow(Date) <= 5 GROUP BY Code, Date
),
curated AS (
    SELECT Code, Date, {parse:C} FROM one_bar
),
last AS (
    SELECT Code, max(Date) AS last_date, arg_max(C, Date) AS last_price FROM curated WHERE C IS NOT NULL GROUP BY Code
),
hits AS (
    SELECT Code, list({'run_id': run_id, 'as_of': as_of} ORDER BY as_of, run_id) AS matches
    FROM (SELECT DISTINCT Code, run_id, as_of FROM matches WHERE label = 'default') GROUP BY Code
),
codes AS (
    SELECT Code FROM fin_summary UNION SELECT Code FROM daily_bars UNION SELECT Code FROM listed_info
)
SELECT c.Code,
    coalesce((SELECT list(DISTINCT CoName ORDER BY CoName) FROM listed_info m WHERE m.Code = c.Code AND CoName IS NOT NULL), []) AS names,
    coalesce(f.filings, []) AS filings, l.last_date, l.last_price, coalesce(h.matches, []) AS matches
FROM codes c LEFT JOIN filed f ON f.Code = c.Code LEFT JOIN last l ON l.Code = c.Code LEFT JOIN hits h ON h.Code = c.Code
WHERE c.Code IS NOT NULL
