-- PER and PBR at {as_of} against the median of positive finite values in the company's sector.
WITH {screen_metrics},
sectors AS (SELECT Code, min(SectorName) AS SectorName FROM listed_info GROUP BY Code),
m AS (
    SELECT r.Code, s.SectorName, r.PER, r.PBR FROM ratios r LEFT JOIN sectors s ON s.Code = r.Code
),
med AS (
    SELECT SectorName,
        median(PER) FILTER (WHERE PER > 0 AND isfinite(PER)) AS per_median,
        median(PBR) FILTER (WHERE PBR > 0 AND isfinite(PBR)) AS pbr_median
    FROM m GROUP BY SectorName
)
SELECT m.Code, m.SectorName, m.PER, m.PBR, med.per_median, med.pbr_median,
    CASE WHEN m.PER > 0 AND isfinite(m.PER) AND med.per_median > 0 THEN m.PER / med.per_median END AS per_rel,
    CASE WHEN m.PBR > 0 AND isfinite(m.PBR) AND med.pbr_median > 0 THEN m.PBR / med.pbr_median END AS pbr_rel
FROM m LEFT JOIN med ON med.SectorName IS NOT DISTINCT FROM m.SectorName
