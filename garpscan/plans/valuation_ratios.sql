-- PER, PBR and ROE at {as_of} of every current-window company with a Price, EPS or BPS.
WITH {screen_metrics}
SELECT Code, Price, EPS, BPS, PER, PBR, ROE
FROM ratios
WHERE Price IS NOT NULL OR EPS IS NOT NULL OR BPS IS NOT NULL
ORDER BY Code
