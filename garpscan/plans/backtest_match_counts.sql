-- Matches per run (0 when none) and whether the run had all its inputs.
WITH {backtest_metrics}
SELECT r.run_id, r.as_of, r.label,
    (SELECT count(*) FROM matches m WHERE m.run_id = r.run_id) AS matches,
    c.ok AS ran
FROM runs r JOIN checks c ON c.run_id = r.run_id
