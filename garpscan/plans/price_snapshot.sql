-- Every company's close on the market-wide snapshot day of a screen at {as_of}.
WITH {screen_metrics}
SELECT snapshot_date, Code, Price
FROM prices
ORDER BY Code
