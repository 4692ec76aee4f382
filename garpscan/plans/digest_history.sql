-- Every default run's digest, with the codes that entered or left since the default run before.
WITH {backtest_metrics},
ordered AS (
    SELECT c.run_id, c.as_of, row_number() OVER (ORDER BY c.as_of, c.run_id) AS idx
    FROM checks c JOIN runs r ON r.run_id = c.run_id
    WHERE c.ok AND r.label = 'default'
),
entries AS (
    SELECT run_id, Code, CompanyName, {entry} AS entry FROM matches
),
per_run AS (
    SELECT o.idx, o.run_id, o.as_of, count(e.entry) AS n_matches,
        string_agg(e.entry, chr(10) ORDER BY e.Code, e.CompanyName NULLS FIRST) AS entries,
        coalesce(list_sort(list(DISTINCT e.Code) FILTER (WHERE e.Code IS NOT NULL)), []) AS codes
    FROM ordered o LEFT JOIN entries e ON e.run_id = o.run_id
    GROUP BY o.idx, o.run_id, o.as_of
)
SELECT c.run_id, c.as_of, c.n_matches,
    CASE WHEN c.n_matches = 0 THEN '本日の該当銘柄なし'
         ELSE '【割安成長株スクリーニング】' || c.n_matches || '銘柄' || chr(10) || chr(10) || c.entries END AS body,
    CASE WHEN p.idx IS NOT NULL THEN list_filter(c.codes, lambda x: NOT list_contains(p.codes, x)) END AS entered_codes,
    CASE WHEN p.idx IS NOT NULL THEN list_filter(p.codes, lambda x: NOT list_contains(c.codes, x)) END AS left_codes
FROM per_run c LEFT JOIN per_run p ON p.idx = c.idx - 1
