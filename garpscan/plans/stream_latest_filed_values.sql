-- Per Code over all filings: each measure's newest non-null value by (DiscDate, seq), and the newest DiscDate.
WITH rows AS (
    SELECT Code, DiscDate, seq, {parse:Sales}, {parse:OP}, {parse:EPS}, {parse:BPS}
    FROM fin_summary
    WHERE Code IS NOT NULL AND DiscDate IS NOT NULL
)
SELECT Code, max(DiscDate) AS last_date,
    arg_max(Sales, {'d': DiscDate, 's': seq}) FILTER (WHERE Sales IS NOT NULL) AS Sales,
    arg_max(OP, {'d': DiscDate, 's': seq}) FILTER (WHERE OP IS NOT NULL) AS OP,
    arg_max(EPS, {'d': DiscDate, 's': seq}) FILTER (WHERE EPS IS NOT NULL) AS EPS,
    arg_max(BPS, {'d': DiscDate, 's': seq}) FILTER (WHERE BPS IS NOT NULL) AS BPS
FROM rows
GROUP BY Code
