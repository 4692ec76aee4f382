-- Companies surviving each successive default screen condition at {as_of}.
WITH {screen_metrics},
s AS (
    SELECT Code,
        PER > 0 AND PER <= 20 AS c1, PBR > 0 AND PBR <= 3 AS c2, ROE >= 10 AS c3,
        Sales_growth >= 10 AS c4, OP_growth >= 10 AS c5
    FROM ratios
)
SELECT 1 AS step, 'current' AS stage, count(DISTINCT Code) AS companies FROM s
UNION ALL SELECT 2, 'per', count(DISTINCT Code) FILTER (WHERE c1) FROM s
UNION ALL SELECT 3, 'pbr', count(DISTINCT Code) FILTER (WHERE c1 AND c2) FROM s
UNION ALL SELECT 4, 'roe', count(DISTINCT Code) FILTER (WHERE c1 AND c2 AND c3) FROM s
UNION ALL SELECT 5, 'sales_growth', count(DISTINCT Code) FILTER (WHERE c1 AND c2 AND c3 AND c4) FROM s
UNION ALL SELECT 6, 'op_growth', count(DISTINCT Code) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5) FROM s
