-- Codes with two or more master rows and their distinct non-null names in code-point order.
SELECT Code, count(*) AS n_rows,
    coalesce(list_sort(list(DISTINCT CoName) FILTER (WHERE CoName IS NOT NULL)), []) AS names
FROM listed_info
GROUP BY Code
HAVING count(*) >= 2
