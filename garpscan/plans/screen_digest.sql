-- The one-message digest of the screen at {as_of}: header and count, a blank line, two lines per match.
WITH {screen_metrics},
result AS (
    SELECT r.Code, m.CoName AS CompanyName, r.Price, r.PER, r.PBR, r.ROE, r.Sales_growth, r.OP_growth
    FROM ratios r
    LEFT JOIN listed_info m ON m.Code = r.Code
    WHERE r.PER > 0 AND r.PER <= 20 AND r.PBR > 0 AND r.PBR <= 3 AND r.ROE >= 10
      AND r.Sales_growth >= 10 AND r.OP_growth >= 10
),
entries AS (
    SELECT Code, CompanyName, {entry} AS entry FROM result
)
SELECT count(*) AS n_matches,
    CASE WHEN count(*) = 0 THEN '本日の該当銘柄なし'
         ELSE '【割安成長株スクリーニング】' || count(*) || '銘柄' || chr(10) || chr(10)
              || string_agg(entry, chr(10) ORDER BY Code, CompanyName NULLS FIRST) END AS body
FROM entries
