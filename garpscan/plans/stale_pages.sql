-- Accepted bar records whose own Date differs from the requested day.
WITH {page_verdicts},
bars AS (
    SELECT request_date, attempt,
        TRY_CAST(strptime(json_extract_string(item, '$.Date'), '%Y-%m-%d') AS DATE) AS Date
    FROM accepted_items WHERE endpoint = '/equities/bars/daily'
)
SELECT request_date, min(attempt) AS attempt, Date, count(*) AS records
FROM bars
WHERE Date IS NULL OR Date <> request_date
GROUP BY request_date, Date
