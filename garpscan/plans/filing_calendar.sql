-- Distinct filings and filing companies per disclosure day and document type.
SELECT DiscDate, DocType, count(DISTINCT seq) AS filings, count(DISTINCT Code) AS companies,
    CAST(isodow(DiscDate) AS INTEGER) AS weekday
FROM fin_summary
WHERE DiscDate IS NOT NULL
GROUP BY DiscDate, DocType
