-- Filing measures whose text is present, not empty and not a number.
WITH src AS (
    SELECT seq, Code, DiscDate, Sales, OP, OdP, NP, EPS, BPS, TA, Eq, EqAR, FSales, FOP, FNP, FEPS FROM fin_summary
),
long AS (
    UNPIVOT src
    ON Sales, OP, OdP, NP, EPS, BPS, TA, Eq, EqAR, FSales, FOP, FNP, FEPS
    INTO NAME measure VALUE raw
)
SELECT seq, Code, DiscDate, measure, raw
FROM long
WHERE raw <> '' AND NOT regexp_matches(raw, '{num}')
