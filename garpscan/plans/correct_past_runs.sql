-- Matches of every affected run in the pages landed before 2025-03-01 and in all pages.
WITH before AS (
    WITH api_responses AS (SELECT * FROM api_responses WHERE fetched_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
    {page_verdicts}
    SELECT * FROM accepted_items
),
after AS (
    WITH {page_verdicts}
    SELECT * FROM accepted_items
),
items AS (
    SELECT 'before' AS side, * FROM before UNION ALL SELECT 'after', * FROM after
),
affected AS (
    {affected_runs}
),
runs AS (
    SELECT s.side, r.*, CAST(r.as_of - 90 AS DATE) AS e
    FROM screen_runs r SEMI JOIN affected a ON a.run_id = r.run_id, (VALUES ('before'), ('after')) s(side)
),
dates AS (
    SELECT DISTINCT side, as_of, e FROM runs
),
fin AS (
    SELECT side, {'r': request_date, 'a': attempt, 'p': page_no, 'o': pos} AS seq, item ->> '$.Code' AS Code,
        {day:d} AS DiscDate, {parse:Sales}, {parse:OP}, {parse:EPS}, {parse:BPS}
    FROM (SELECT *, item ->> '$.DiscDate' AS d, item ->> '$.Sales' AS Sales, item ->> '$.OP' AS OP,
              item ->> '$.EPS' AS EPS, item ->> '$.BPS' AS BPS
          FROM items WHERE endpoint = '/fins/summary')
),
bars AS (
    SELECT side, fetched_at, item ->> '$.Code' AS Code, {day:d} AS Date, item ->> '$.C' AS C
    FROM (SELECT *, item ->> '$.Date' AS d FROM items WHERE endpoint = '/equities/bars/daily')
),
filings AS (
    SELECT a.as_of, f.*, f.DiscDate >= a.e - 30 AS is_now
    FROM dates a JOIN fin f
      ON f.side = a.side AND (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
    WHERE isodow(f.DiscDate) <= 5
),
latest AS (
    SELECT side, as_of, Code, is_now,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
        arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS
    FROM filings WHERE Code IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT side, as_of FROM filings GROUP BY ALL HAVING bool_or(is_now) AND NOT bool_and(is_now)
),
snaps AS (
    SELECT a.side, a.as_of, max(b.Date) AS day
    FROM dates a JOIN bars b ON b.side = a.side AND b.Date BETWEEN a.e - 29 AND a.e
    WHERE isodow(b.Date) <= 5 GROUP BY ALL
),
closes AS (
    SELECT s.side, s.as_of, b.Code, arg_max_null(b.C, b.fetched_at) AS C
    FROM snaps s JOIN bars b ON b.side = s.side AND b.Date = s.day GROUP BY ALL
),
prices AS (
    SELECT side, as_of, Code, {parse:C} FROM closes
),
ratios AS (
    SELECT n.side, n.as_of, n.Code, {div:x.C:n.EPS} AS PER, {div:x.C:n.BPS} AS PBR, {div:n.EPS:n.BPS} * 100 AS ROE,
        {div:(n.Sales - p.Sales):abs(p.Sales)} * 100 AS Sales_growth, {div:(n.OP - p.OP):abs(p.OP)} * 100 AS OP_growth
    FROM latest n
    JOIN latest p ON NOT p.is_now AND p.side = n.side AND p.as_of = n.as_of AND p.Code = n.Code
    JOIN prices x ON x.side = n.side AND x.as_of = n.as_of AND x.Code = n.Code
    WHERE n.is_now
),
matches AS (
    SELECT r.side, r.run_id, list(DISTINCT m.Code ORDER BY m.Code) AS codes
    FROM runs r JOIN ratios m ON m.side = r.side AND m.as_of = r.as_of
    WHERE m.PER > 0 AND m.PER <= r.per_max AND m.PBR > 0 AND m.PBR <= r.pbr_max AND m.ROE >= r.roe_min
      AND m.Sales_growth >= r.sales_growth_min AND m.OP_growth >= r.op_growth_min
    GROUP BY ALL
),
screened AS (
    SELECT r.run_id, r.as_of, r.side, s.day,
        CASE WHEN f.as_of IS NOT NULL AND s.day IS NOT NULL THEN coalesce(m.codes, []) END AS codes
    FROM runs r
    LEFT JOIN filled f ON f.side = r.side AND f.as_of = r.as_of
    LEFT JOIN snaps s ON s.side = r.side AND s.as_of = r.as_of
    LEFT JOIN matches m ON m.side = r.side AND m.run_id = r.run_id
)
SELECT b.run_id, b.as_of, b.day AS snapshot_before, a.day AS snapshot_after, b.codes AS codes_before, a.codes AS codes_after
FROM screened b JOIN screened a ON a.run_id = b.run_id AND a.side = 'after'
WHERE b.side = 'before'
