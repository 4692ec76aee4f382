-- The two digest lines of each company passing the screen at {as_of}.
WITH {screen_metrics},
result AS (
    SELECT r.Code, m.CoName AS CompanyName, r.Price, r.PER, r.PBR, r.ROE, r.Sales_growth, r.OP_growth
    FROM ratios r
    LEFT JOIN listed_info m ON m.Code = r.Code
    WHERE r.PER > 0 AND r.PER <= 20 AND r.PBR > 0 AND r.PBR <= 3 AND r.ROE >= 10
      AND r.Sales_growth >= 10 AND r.OP_growth >= 10
)
SELECT Code, CompanyName, {entry} AS entry FROM result
