-- Every run screened over the pages whose fetch was complete and fully landed by its as_of (UTC day).
WITH {page_verdicts},
runs AS (
    SELECT *, CAST(as_of - INTERVAL 90 DAY AS DATE) AS e FROM screen_runs
),
ready AS (
    SELECT *, CAST(to_timestamp(floor(epoch_us(last_fetched_at) / 86400000000) * 86400) AS DATE) AS ready_day
    FROM verdicts WHERE complete
),
vis AS (
    SELECT r.run_id, v.endpoint, v.request_date, max(v.attempt) AS attempt
    FROM runs r JOIN ready v
      ON v.ready_day <= r.as_of AND isodow(v.request_date) <= 5
     AND ((v.endpoint = '/fins/summary'
           AND (v.request_date BETWEEN r.e - 30 AND r.e - 1 OR v.request_date BETWEEN r.e - 395 AND r.e - 366))
       OR (v.endpoint = '/equities/bars/daily' AND v.request_date BETWEEN r.e - 29 AND r.e))
    GROUP BY r.run_id, v.endpoint, v.request_date
),
master_vis AS (
    SELECT r.run_id, max(v.attempt) AS master_attempt
    FROM runs r JOIN ready v ON v.endpoint = '/listed/info' AND v.ready_day <= r.as_of
    GROUP BY r.run_id
),
fin AS (
    SELECT x.run_id, i.request_date, i.attempt, i.page_no, i.pos,
        json_extract_string(i.item, '$.Code') AS Code,
        TRY_CAST(strptime(json_extract_string(i.item, '$.DiscDate'), '%Y-%m-%d') AS DATE) AS DiscDate,
        json_extract_string(i.item, '$.Sales') AS Sales,
        json_extract_string(i.item, '$.OP') AS OP,
        json_extract_string(i.item, '$.EPS') AS EPS,
        json_extract_string(i.item, '$.BPS') AS BPS
    FROM complete_items i JOIN vis x
      ON x.endpoint = i.endpoint AND x.request_date = i.request_date AND x.attempt = i.attempt
    WHERE i.endpoint = '/fins/summary'
),
filings AS (
    SELECT f.run_id,
        CASE WHEN f.DiscDate BETWEEN r.e - 30 AND r.e - 1 THEN 'now' ELSE 'prev' END AS period,
        f.Code, f.DiscDate, {'r': f.request_date, 'a': f.attempt, 'p': f.page_no, 'o': f.pos} AS seq,
        {parse:Sales}, {parse:OP}, {parse:EPS}, {parse:BPS}
    FROM fin f JOIN runs r ON r.run_id = f.run_id
    WHERE f.Code IS NOT NULL AND isodow(f.DiscDate) <= 5
      AND (f.DiscDate BETWEEN r.e - 30 AND r.e - 1 OR f.DiscDate BETWEEN r.e - 395 AND r.e - 366)
),
counts AS (
    SELECT f.run_id,
        count(*) FILTER (WHERE f.DiscDate BETWEEN r.e - 30 AND r.e - 1) AS now_rows,
        count(*) FILTER (WHERE f.DiscDate BETWEEN r.e - 395 AND r.e - 366) AS prev_rows
    FROM fin f JOIN runs r ON r.run_id = f.run_id
    WHERE isodow(f.DiscDate) <= 5
      AND (f.DiscDate BETWEEN r.e - 30 AND r.e - 1 OR f.DiscDate BETWEEN r.e - 395 AND r.e - 366)
    GROUP BY f.run_id
),
latest AS (
    SELECT run_id, period, Code,
        arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
        arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
        arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
        arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS
    FROM filings
    GROUP BY run_id, period, Code
),
bars AS (
    SELECT x.run_id, i.fetched_at,
        json_extract_string(i.item, '$.Code') AS Code,
        TRY_CAST(strptime(json_extract_string(i.item, '$.Date'), '%Y-%m-%d') AS DATE) AS Date,
        json_extract_string(i.item, '$.C') AS C
    FROM complete_items i JOIN vis x
      ON x.endpoint = i.endpoint AND x.request_date = i.request_date AND x.attempt = i.attempt
    WHERE i.endpoint = '/equities/bars/daily'
),
window_bars AS (
    SELECT b.* FROM bars b JOIN runs r ON r.run_id = b.run_id
    WHERE b.Date BETWEEN r.e - 29 AND r.e AND isodow(b.Date) <= 5
),
snap AS (
    SELECT run_id, max(Date) AS snapshot_date FROM window_bars GROUP BY run_id
),
snap_rows AS (
    SELECT s.run_id, s.snapshot_date, count(*) AS snapshot_rows
    FROM snap s JOIN window_bars b ON b.run_id = s.run_id AND b.Date = s.snapshot_date
    GROUP BY s.run_id, s.snapshot_date
),
prices AS (
    SELECT b.run_id, b.Code,
        CASE WHEN regexp_matches(arg_max_null(b.C, b.fetched_at), '{num}')
             THEN TRY_CAST(trim(arg_max_null(b.C, b.fetched_at)) AS DOUBLE) END AS Price
    FROM window_bars b JOIN snap s ON s.run_id = b.run_id AND b.Date = s.snapshot_date
    GROUP BY b.run_id, b.Code
),
master AS (
    SELECT i.attempt AS master_attempt, json_extract_string(i.item, '$.Code') AS Code,
        json_extract_string(i.item, '$.CoName') AS CompanyName
    FROM complete_items i WHERE i.endpoint = '/listed/info'
),
ok_runs AS (
    SELECT r.*, s.snapshot_date, m.master_attempt
    FROM runs r
    JOIN counts c ON c.run_id = r.run_id AND c.now_rows > 0 AND c.prev_rows > 0
    JOIN snap_rows s ON s.run_id = r.run_id AND s.snapshot_rows > 0
    JOIN master_vis m ON m.run_id = r.run_id
),
joined AS (
    SELECT n.run_id, n.Code, n.EPS, n.BPS, n.Sales AS Sales_now, p.Sales AS Sales_prev,
           n.OP AS OP_now, p.OP AS OP_prev, pr.Price
    FROM latest n
    LEFT JOIN latest p ON p.period = 'prev' AND p.Code = n.Code AND p.run_id = n.run_id
    LEFT JOIN prices pr ON pr.Code = n.Code AND pr.run_id = n.run_id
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
SELECT o.run_id, o.as_of, o.snapshot_date, m.Code, ms.CompanyName, m.Price, m.PER, m.PBR, m.ROE,
    m.Sales_growth, m.OP_growth
FROM ok_runs o
JOIN ratios m ON m.run_id = o.run_id
LEFT JOIN master ms ON ms.master_attempt = o.master_attempt AND ms.Code = m.Code
WHERE m.PER > 0 AND m.PER <= o.per_max AND m.PBR > 0 AND m.PBR <= o.pbr_max
  AND m.ROE >= o.roe_min AND m.Sales_growth >= o.sales_growth_min AND m.OP_growth >= o.op_growth_min
