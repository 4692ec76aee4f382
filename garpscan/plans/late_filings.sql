-- Filings with an earlier-arrived (smaller seq) filing of the same company dated later.
WITH rows AS (
    SELECT DISTINCT ON (seq) seq, Code, DiscDate
    FROM fin_summary
    WHERE Code IS NOT NULL AND DiscDate IS NOT NULL
),
newer AS (
    SELECT r.seq, r.Code, r.DiscDate, max(o.DiscDate) AS newer_date
    FROM rows r JOIN rows o ON o.Code = r.Code AND o.seq < r.seq
    GROUP BY r.seq, r.Code, r.DiscDate
)
SELECT seq, Code, DiscDate, newer_date FROM newer WHERE newer_date > DiscDate
