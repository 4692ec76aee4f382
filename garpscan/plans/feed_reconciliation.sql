-- Records of the flat tables and of the landed pages per day, and how many are the same.
WITH landed AS (
    WITH {page_verdicts}
    SELECT endpoint, item FROM accepted_items
),
texts AS (
    SELECT 'filings' AS feed, DiscDate AS day, 1 AS t, 0 AS p,
        [Code, DiscTime, DiscNo, DocType, CurPerType, CurPerEn] AS texts,
        [Sales, OP, OdP, NP, EPS, BPS, TA, Eq, EqAR, FSales, FOP, FNP, FEPS] AS numbers
    FROM fin_summary
    UNION ALL
    SELECT 'filings', TRY_CAST(item ->> '$.DiscDate' AS DATE), 0, 1,
        item ->> ['$.Code', '$.DiscTime', '$.DiscNo', '$.DocType', '$.CurPerType', '$.CurPerEn'],
        item ->> ['$.Sales', '$.OP', '$.OdP', '$.NP', '$.EPS', '$.BPS', '$.TA', '$.Eq', '$.EqAR', '$.FSales', '$.FOP', '$.FNP', '$.FEPS']
    FROM landed WHERE endpoint = '/fins/summary'
    UNION ALL
    SELECT 'bars', Date, 1, 0, [Code, UL, LL], [O, H, L, C, Vo, Va, AdjFactor, AdjC] FROM daily_bars
    UNION ALL
    SELECT 'bars', TRY_CAST(item ->> '$.Date' AS DATE), 0, 1, item ->> ['$.Code', '$.UL', '$.LL'],
        item ->> ['$.O', '$.H', '$.L', '$.C', '$.Vo', '$.Va', '$.AdjFactor', '$.AdjC']
    FROM landed WHERE endpoint = '/equities/bars/daily'
),
compared AS (
    SELECT feed, day, sum(t) AS t, sum(p) AS p
    FROM (SELECT feed, day, t, p, texts, list_transform(numbers, lambda x:
        CASE WHEN regexp_matches(x, '{num}') THEN CAST(TRY_CAST(trim(x) AS DOUBLE) AS VARCHAR) ELSE '=' || x END) AS numbers FROM texts)
    GROUP BY feed, day, texts, numbers
)
SELECT feed, day, CAST(sum(t) AS BIGINT) AS table_rows, CAST(sum(p) AS BIGINT) AS page_rows,
    CAST(sum(least(t, p)) AS BIGINT) AS matched,
    CAST(sum(t - least(t, p)) AS BIGINT) AS only_in_table, CAST(sum(p - least(t, p)) AS BIGINT) AS only_in_pages
FROM compared
GROUP BY feed, day
