-- Every filing row with Sales, OP, EPS and BPS parsed by the number rule.
SELECT seq, Code, DiscDate,
    CASE WHEN regexp_matches(Sales, '{num}') THEN TRY_CAST(trim(Sales) AS DOUBLE) END AS Sales,
    CASE WHEN regexp_matches(OP, '{num}') THEN TRY_CAST(trim(OP) AS DOUBLE) END AS OP,
    CASE WHEN regexp_matches(EPS, '{num}') THEN TRY_CAST(trim(EPS) AS DOUBLE) END AS EPS,
    CASE WHEN regexp_matches(BPS, '{num}') THEN TRY_CAST(trim(BPS) AS DOUBLE) END AS BPS
FROM fin_summary
