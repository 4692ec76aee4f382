-- Unfiltered metrics of every company filing in the current window at {as_of}.
WITH {screen_metrics}
SELECT Code, Price, EPS, BPS, Sales_now, Sales_prev, OP_now, OP_prev,
       PER, PBR, ROE, Sales_growth, OP_growth
FROM ratios
ORDER BY Code
