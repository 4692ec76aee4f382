-- Fetch outcomes per endpoint and month, and the month's days with no successful fetch.
WITH {page_verdicts},
v AS (
    SELECT endpoint, date_trunc('month', request_date)::DATE AS month, request_date,
        coalesce(reason, 'ok') AS outcome
    FROM verdicts
),
lost AS (
    SELECT endpoint, month, count(*) FILTER (WHERE NOT recovered) AS lost_days
    FROM (SELECT endpoint, month, request_date, bool_or(outcome = 'ok') AS recovered
          FROM v GROUP BY endpoint, month, request_date)
    GROUP BY endpoint, month
)
SELECT v.endpoint, v.month, v.outcome, count(*) AS fetches, l.lost_days
FROM v JOIN lost l ON l.endpoint = v.endpoint AND l.month IS NOT DISTINCT FROM v.month
GROUP BY v.endpoint, v.month, v.outcome, l.lost_days
