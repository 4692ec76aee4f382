-- Latest non-null value of each measure per company in the current window at {as_of}.
WITH {screen_metrics}
SELECT Code, last_date, Sales, OP, EPS, BPS
FROM latest
WHERE period = 'now'
ORDER BY Code
