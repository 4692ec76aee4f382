-- Year-on-year growth of sales and operating profit per current-window company at {as_of}.
WITH {screen_metrics}
SELECT Code, Sales_now, Sales_prev, OP_now, OP_prev, Sales_growth, OP_growth
FROM ratios
ORDER BY Code
