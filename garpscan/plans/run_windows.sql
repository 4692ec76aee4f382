-- Every run's date ranges and its yyyyMMdd end key.
WITH r AS (SELECT run_id, as_of, CAST(as_of - INTERVAL 90 DAY AS DATE) AS e FROM screen_runs)
SELECT run_id, as_of, e AS "end", e - 30 AS now_from, e - 1 AS now_to, e - 395 AS prev_from,
    e - 366 AS prev_to, e - 29 AS bars_from, e AS bars_to, strftime(e, '%Y%m%d') AS end_key
FROM r
