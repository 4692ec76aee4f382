-- (Code, Date) bars delivered in more than one row; a null close counts as a value.
SELECT Code, Date, count(*) AS rows,
    count(DISTINCT fetched_at) AS deliveries,
    count(DISTINCT C) + max(CASE WHEN C IS NULL THEN 1 ELSE 0 END) AS closes,
    count(DISTINCT C) + max(CASE WHEN C IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting,
    min(fetched_at) AS first_fetch,
    max(fetched_at) AS last_fetch
FROM daily_bars
GROUP BY Code, Date
HAVING count(*) > 1
