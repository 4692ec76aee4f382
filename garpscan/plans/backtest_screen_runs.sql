-- Every run's screen at its own as_of with its own limits; runs with empty inputs give no rows.
WITH {backtest_metrics}
SELECT run_id, snapshot_date, Code, CompanyName, Price, PER, PBR, ROE, Sales_growth, OP_growth
FROM matches
