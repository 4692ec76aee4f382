-- Per run, the needed (endpoint, weekday) requests without a complete fetch.
WITH {page_verdicts},
runs AS (SELECT run_id, CAST(as_of - INTERVAL 90 DAY AS DATE) AS e FROM screen_runs),
needed AS (
    SELECT run_id, '/fins/summary' AS endpoint, CAST(unnest(generate_series(e - 30, e - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM runs
    UNION ALL
    SELECT run_id, '/fins/summary', CAST(unnest(generate_series(e - 395, e - 366, INTERVAL 1 DAY)) AS DATE) FROM runs
    UNION ALL
    SELECT run_id, '/equities/bars/daily', CAST(unnest(generate_series(e - 29, e, INTERVAL 1 DAY)) AS DATE) FROM runs
)
SELECT DISTINCT n.run_id, n.endpoint, n.d AS request_date
FROM needed n
WHERE isodow(n.d) <= 5
  AND NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.complete AND v.endpoint = n.endpoint AND v.request_date = n.d)
