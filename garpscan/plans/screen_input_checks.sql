-- Per run: rows in each filing window, the snapshot day and its rows, and whether all have rows.
WITH {backtest_metrics}
SELECT run_id, now_rows, prev_rows, snapshot_date, snapshot_rows, ok FROM checks
