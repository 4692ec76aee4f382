-- Codes entering or leaving the default screen between consecutive default runs that ran.
WITH {backtest_metrics},
ordered AS (
    SELECT c.run_id, c.as_of, row_number() OVER (ORDER BY c.as_of, c.run_id) AS idx
    FROM checks c JOIN runs r ON r.run_id = c.run_id
    WHERE c.ok AND r.label = 'default'
),
hits AS (
    SELECT DISTINCT o.idx, m.Code FROM matches m JOIN ordered o ON o.run_id = m.run_id
),
changes AS (
    SELECT h.idx, h.Code, 'entered' AS change FROM hits h
    WHERE h.idx > 1 AND NOT EXISTS (SELECT 1 FROM hits p WHERE p.idx = h.idx - 1 AND p.Code = h.Code)
    UNION ALL
    SELECT p.idx + 1 AS idx, p.Code, 'left' AS change FROM hits p
    WHERE p.idx + 1 <= (SELECT max(idx) FROM ordered)
      AND NOT EXISTS (SELECT 1 FROM hits h WHERE h.idx = p.idx + 1 AND h.Code = p.Code)
)
SELECT o.run_id, o.as_of, c.Code, c.change FROM changes c JOIN ordered o ON o.idx = c.idx
