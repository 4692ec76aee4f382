-- Matches at {as_of} for every combination of the limit grid.
WITH {screen_metrics},
grid AS (
    SELECT p.per_max, b.pbr_max, r.roe_min, g.growth_min
    FROM (VALUES (10.0), (15.0), (20.0), (25.0), (30.0)) p(per_max),
         (VALUES (1.0), (2.0), (3.0), (4.0)) b(pbr_max),
         (VALUES (5.0), (8.0), (10.0), (12.0), (15.0)) r(roe_min),
         (VALUES (0.0), (5.0), (10.0), (15.0), (20.0)) g(growth_min)
)
SELECT CAST(g.per_max AS DOUBLE) AS per_max, CAST(g.pbr_max AS DOUBLE) AS pbr_max,
    CAST(g.roe_min AS DOUBLE) AS roe_min, CAST(g.growth_min AS DOUBLE) AS growth_min,
    (SELECT count(*) FROM ratios m
     WHERE m.PER > 0 AND m.PER <= g.per_max AND m.PBR > 0 AND m.PBR <= g.pbr_max
       AND m.ROE >= g.roe_min AND m.Sales_growth >= g.growth_min AND m.OP_growth >= g.growth_min) AS matches
FROM grid g
