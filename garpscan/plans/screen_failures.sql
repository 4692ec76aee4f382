-- Per current-window company at {as_of}: the screen conditions it fails, in screen order.
WITH {screen_metrics},
f AS (
    SELECT Code, list_filter([
        CASE WHEN Price IS NULL THEN 'price' END,
        CASE WHEN Sales_prev IS NULL OR OP_prev IS NULL THEN 'prior' END,
        CASE WHEN NOT coalesce(PER > 0 AND PER <= 20, false) THEN 'per' END,
        CASE WHEN NOT coalesce(PBR > 0 AND PBR <= 3, false) THEN 'pbr' END,
        CASE WHEN NOT coalesce(ROE >= 10, false) THEN 'roe' END,
        CASE WHEN NOT coalesce(Sales_growth >= 10, false) THEN 'sales_growth' END,
        CASE WHEN NOT coalesce(OP_growth >= 10, false) THEN 'op_growth' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM ratios
)
SELECT Code, failed, len(failed) = 0 AS passes FROM f
