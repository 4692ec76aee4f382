-- Row counts a screen at {as_of} logs, one row per stage.
WITH {screen_metrics},
w AS (
    SELECT f.Code, CASE WHEN f.DiscDate BETWEEN a.e - 30 AND a.e - 1 THEN 'now' ELSE 'prev' END AS period
    FROM fin_summary f, anchor a
    WHERE isodow(f.DiscDate) <= 5
      AND (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
)
SELECT 'now_rows' AS stage, count(*) FILTER (WHERE period = 'now') AS rows FROM w
UNION ALL SELECT 'prev_rows', count(*) FILTER (WHERE period = 'prev') FROM w
UNION ALL SELECT 'now_codes', count(DISTINCT Code) FILTER (WHERE period = 'now') FROM w
UNION ALL SELECT 'prev_codes', count(DISTINCT Code) FILTER (WHERE period = 'prev') FROM w
UNION ALL SELECT 'snapshot_rows', count(*) FROM daily_bars b, snap s WHERE b.Date = s.d
UNION ALL SELECT 'matches', count(*) FROM ratios r LEFT JOIN listed_info m ON m.Code = r.Code
    WHERE r.PER > 0 AND r.PER <= 20 AND r.PBR > 0 AND r.PBR <= 3 AND r.ROE >= 10
      AND r.Sales_growth >= 10 AND r.OP_growth >= 10
