-- Every default run's matches in data 90 days old and in data up to its own date, with both prices.
WITH digest AS (
    WITH {backtest_metrics}
    SELECT c.run_id, c.as_of, p.Code, p.C AS price, m.Code IS NOT NULL AS matched
    FROM checks c JOIN prices p ON p.as_of = c.as_of
    LEFT JOIN (SELECT DISTINCT run_id, Code FROM matches) m ON m.run_id = c.run_id AND m.Code = p.Code
    WHERE c.ok
),
current AS (
    WITH {backtest_metrics_undelayed}
    SELECT c.run_id, c.as_of, p.Code, p.C AS price, m.Code IS NOT NULL AS matched
    FROM checks c JOIN prices p ON p.as_of = c.as_of
    LEFT JOIN (SELECT DISTINCT run_id, Code FROM matches) m ON m.run_id = c.run_id AND m.Code = p.Code
    WHERE c.ok
),
both_ran AS (
    SELECT run_id, as_of FROM screen_runs
    WHERE label = 'default' AND run_id IN (SELECT run_id FROM digest) AND run_id IN (SELECT run_id FROM current)
),
found AS (
    SELECT run_id, Code FROM digest WHERE matched UNION SELECT run_id, Code FROM current WHERE matched
)
SELECT b.run_id, b.as_of, f.Code, coalesce(d.matched, false) AS in_digest, coalesce(c.matched, false) AS in_current,
    d.price AS digest_price, c.price AS current_price, {div:c.price:d.price} - 1 AS missed_ret
FROM both_ran b JOIN found f ON f.run_id = b.run_id
LEFT JOIN digest d ON d.run_id = b.run_id AND d.Code = f.Code
LEFT JOIN current c ON c.run_id = b.run_id AND c.Code = f.Code
