-- Filing and bar rows dated on Saturdays or Sundays.
SELECT 'fin_summary' AS source, DiscDate AS day, count(*) AS rows, count(DISTINCT Code) AS codes
FROM fin_summary WHERE isodow(DiscDate) >= 6 GROUP BY DiscDate
UNION ALL
SELECT 'daily_bars' AS source, Date AS day, count(*) AS rows, count(DISTINCT Code) AS codes
FROM daily_bars WHERE isodow(Date) >= 6 GROUP BY Date
