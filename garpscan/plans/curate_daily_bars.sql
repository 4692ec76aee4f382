-- One typed bar per (Code, Date): the values of the latest delivery.
WITH latest AS (
    SELECT Code, Date, max(fetched_at) AS fetched_at,
        arg_max_null({'O': O, 'H': H, 'L': L, 'C': C, 'Vo': Vo, 'AdjC': AdjC}, fetched_at) AS v
    FROM daily_bars
    GROUP BY Code, Date
)
SELECT Code, Date,
    CASE WHEN regexp_matches(v.O, '{num}') THEN TRY_CAST(trim(v.O) AS DOUBLE) END AS O,
    CASE WHEN regexp_matches(v.H, '{num}') THEN TRY_CAST(trim(v.H) AS DOUBLE) END AS H,
    CASE WHEN regexp_matches(v.L, '{num}') THEN TRY_CAST(trim(v.L) AS DOUBLE) END AS L,
    CASE WHEN regexp_matches(v.C, '{num}') THEN TRY_CAST(trim(v.C) AS DOUBLE) END AS C,
    CASE WHEN regexp_matches(v.Vo, '{num}') THEN TRY_CAST(trim(v.Vo) AS DOUBLE) END AS Vo,
    CASE WHEN regexp_matches(v.AdjC, '{num}') THEN TRY_CAST(trim(v.AdjC) AS DOUBLE) END AS AdjC,
    fetched_at
FROM latest
