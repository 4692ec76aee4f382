-- Runs before 2025-03-01 that read a day whose accepted records have changed since.
WITH before AS (
    WITH api_responses AS (SELECT * FROM api_responses WHERE fetched_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
    {page_verdicts}
    SELECT endpoint, request_date, item FROM accepted_items
),
after AS (
    WITH {page_verdicts}
    SELECT endpoint, request_date, item FROM accepted_items
),
signed AS (
    SELECT endpoint, request_date, -1 AS sign, item FROM before UNION ALL SELECT endpoint, request_date, 1, item FROM after
),
read_fields AS (
    SELECT endpoint, request_date, sign,
        CASE endpoint WHEN '/fins/summary' THEN {'d': TRY_CAST(item ->> '$.DiscDate' AS DATE), 'f': item ->> [
            '$.Code', '$.DiscTime', '$.DiscNo', '$.DocType', '$.CurPerType', '$.CurPerEn', '$.Sales', '$.OP', '$.OdP',
            '$.NP', '$.EPS', '$.BPS', '$.TA', '$.Eq', '$.EqAR', '$.FSales', '$.FOP', '$.FNP', '$.FEPS']}
        ELSE {'d': TRY_CAST(item ->> '$.Date' AS DATE), 'f': item ->> [
            '$.Code', '$.O', '$.H', '$.L', '$.C', '$.UL', '$.LL', '$.Vo', '$.Va', '$.AdjFactor', '$.AdjC']} END AS record
    FROM signed
    WHERE endpoint <> '/listed/info'
),
changed AS (
    SELECT DISTINCT endpoint, request_date
    FROM (SELECT endpoint, request_date, record FROM read_fields GROUP BY ALL HAVING sum(sign) <> 0)
),
needed AS (
    SELECT r.run_id, r.as_of, w.endpoint, CAST(r.as_of - 90 - CAST(w.back AS INTEGER) AS DATE) AS day
    FROM screen_runs r, (
        SELECT '/fins/summary' AS endpoint, unnest(generate_series(1, 30) || generate_series(366, 395)) AS back
        UNION ALL SELECT '/equities/bars/daily', unnest(generate_series(0, 29))
    ) w
    WHERE r.as_of < DATE '2025-03-01'
)
SELECT n.run_id, n.as_of,
    count(*) FILTER (WHERE n.endpoint = '/fins/summary') AS filing_days,
    count(*) FILTER (WHERE n.endpoint = '/equities/bars/daily') AS bar_days
FROM needed n JOIN changed c ON c.endpoint = n.endpoint AND c.request_date = n.day
WHERE isodow(n.day) <= 5
GROUP BY n.run_id, n.as_of
