-- Unfiltered company metrics at every run whose current window and snapshot have rows.
WITH {backtest_metrics}
SELECT c.run_id, c.as_of, m.Code, m.Price, m.EPS, m.BPS, m.Sales_now, m.Sales_prev, m.OP_now, m.OP_prev,
    m.PER, m.PBR, m.ROE, m.Sales_growth, m.OP_growth
FROM checks c JOIN ratios m ON m.as_of = c.as_of
WHERE c.now_rows > 0 AND c.snapshot_rows > 0
