-- Filing rows a screen at {as_of} reads, as delivered, tagged with their period.
WITH anchor AS (
    SELECT CAST(DATE '{as_of}' - INTERVAL 90 DAY AS DATE) AS e
)
SELECT CASE WHEN f.DiscDate BETWEEN a.e - 30 AND a.e - 1 THEN 'now' ELSE 'prev' END AS period,
       f.seq, f.Code, f.DiscDate, f.DiscTime, f.DiscNo, f.DocType, f.CurPerType, f.CurPerEn,
       f.Sales, f.OP, f.OdP, f.NP, f.EPS, f.BPS, f.TA, f.Eq, f.EqAR, f.FSales, f.FOP, f.FNP, f.FEPS
FROM fin_summary f, anchor a
WHERE isodow(f.DiscDate) <= 5
  AND (f.DiscDate BETWEEN a.e - 30 AND a.e - 1 OR f.DiscDate BETWEEN a.e - 395 AND a.e - 366)
