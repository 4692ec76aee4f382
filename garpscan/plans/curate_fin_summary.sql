-- Typed filings: one row per seq, rows without a Code excluded.
WITH one AS (
    SELECT DISTINCT ON (seq) * FROM fin_summary
)
SELECT seq, Code, DiscDate, DiscNo, DocType, CurPerType,
    {parse:Sales}, {parse:OP}, {parse:OdP}, {parse:NP}, {parse:EPS}, {parse:BPS}, {parse:TA},
    {parse:Eq}, {parse:EqAR}, {parse:FSales}, {parse:FOP}, {parse:FNP}, {parse:FEPS}
FROM one
WHERE Code IS NOT NULL
