-- The digest each run with non-empty inputs would have sent.
WITH {backtest_metrics},
entries AS (
    SELECT run_id, Code, CompanyName, {entry} AS entry FROM matches
)
SELECT c.run_id, count(e.entry) AS n_matches,
    CASE WHEN count(e.entry) = 0 THEN '本日の該当銘柄なし'
         ELSE '【割安成長株スクリーニング】' || count(e.entry) || '銘柄' || chr(10) || chr(10)
              || string_agg(e.entry, chr(10) ORDER BY e.Code, e.CompanyName NULLS FIRST) END AS body
FROM checks c LEFT JOIN entries e ON e.run_id = c.run_id
WHERE c.ok
GROUP BY c.run_id
