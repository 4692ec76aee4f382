-- Master names of every distinct filing code; no master row gives one null name.
SELECT c.Code, m.CoName AS CompanyName
FROM (SELECT DISTINCT Code FROM fin_summary WHERE Code IS NOT NULL) c
LEFT JOIN listed_info m ON m.Code = c.Code
ORDER BY c.Code
