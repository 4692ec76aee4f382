-- Distinct matching companies per run and sector (least non-null sector of the code's master rows).
WITH {backtest_metrics},
sectors AS (SELECT Code, min(SectorName) AS SectorName FROM listed_info GROUP BY Code)
SELECT m.run_id, s.SectorName, count(DISTINCT m.Code) AS companies
FROM matches m LEFT JOIN sectors s ON s.Code = m.Code
GROUP BY m.run_id, s.SectorName
