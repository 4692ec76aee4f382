-- Codes missing from at least one of the filings, the bars and the master.
WITH f AS (SELECT Code, count(*) AS filings FROM fin_summary WHERE Code IS NOT NULL GROUP BY Code),
b AS (SELECT Code, count(*) AS bars FROM daily_bars WHERE Code IS NOT NULL GROUP BY Code),
m AS (SELECT DISTINCT Code FROM listed_info WHERE Code IS NOT NULL),
codes AS (SELECT Code FROM f UNION SELECT Code FROM b UNION SELECT Code FROM m)
SELECT c.Code,
    f.Code IS NOT NULL AS in_filings,
    b.Code IS NOT NULL AS in_bars,
    m.Code IS NOT NULL AS in_master,
    coalesce(f.filings, 0) AS filings,
    coalesce(b.bars, 0) AS bars
FROM codes c
LEFT JOIN f ON f.Code = c.Code
LEFT JOIN b ON b.Code = c.Code
LEFT JOIN m ON m.Code = c.Code
WHERE f.Code IS NULL OR b.Code IS NULL OR m.Code IS NULL
