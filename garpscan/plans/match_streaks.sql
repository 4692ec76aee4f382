-- Each company's longest streak of consecutive matching default runs.
WITH {backtest_metrics},
ordered AS (
    SELECT c.run_id, c.as_of, row_number() OVER (ORDER BY c.as_of, c.run_id) AS idx
    FROM checks c JOIN runs r ON r.run_id = c.run_id
    WHERE c.ok AND r.label = 'default'
),
hits AS (
    SELECT DISTINCT o.idx, o.as_of, m.Code FROM matches m JOIN ordered o ON o.run_id = m.run_id
),
islands AS (
    SELECT Code, idx, as_of, idx - row_number() OVER (PARTITION BY Code ORDER BY idx) AS island FROM hits
),
streaks AS (
    SELECT Code, island, count(*) AS length, min(as_of) AS f, max(as_of) AS t, min(idx) AS start
    FROM islands GROUP BY Code, island
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Code ORDER BY length DESC, start) AS rk,
        sum(length) OVER (PARTITION BY Code) AS runs_matched
    FROM streaks
)
SELECT Code, CAST(runs_matched AS BIGINT) AS runs_matched, length AS longest, f AS longest_from, t AS longest_to
FROM ranked WHERE rk = 1
