-- Per measure: rows, nulls, blanks, NaN, parsed and other values, repeats included.
WITH long AS (
    SELECT unnest([
        {'measure': 'Sales', 'raw': Sales},
        {'measure': 'OP', 'raw': OP},
        {'measure': 'OdP', 'raw': OdP},
        {'measure': 'NP', 'raw': NP},
        {'measure': 'EPS', 'raw': EPS},
        {'measure': 'BPS', 'raw': BPS},
        {'measure': 'TA', 'raw': TA},
        {'measure': 'Eq', 'raw': Eq},
        {'measure': 'EqAR', 'raw': EqAR},
        {'measure': 'FSales', 'raw': FSales},
        {'measure': 'FOP', 'raw': FOP},
        {'measure': 'FNP', 'raw': FNP},
        {'measure': 'FEPS', 'raw': FEPS}
    ], recursive := true)
    FROM fin_summary
),
counted AS (
    SELECT measure,
        count(*) AS rows,
        count(*) FILTER (WHERE raw IS NULL) AS nulls,
        count(*) FILTER (WHERE regexp_matches(raw, '^\s*$')) AS blanks,
        count(*) FILTER (WHERE lower(raw) = 'nan') AS nan,
        count(*) FILTER (WHERE regexp_matches(raw, '{num}')) AS parsed
    FROM long
    GROUP BY measure
)
SELECT measure, rows, nulls, blanks, nan, parsed, rows - nulls - blanks - nan - parsed AS other
FROM counted
