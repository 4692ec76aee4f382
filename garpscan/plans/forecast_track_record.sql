-- First and last full-year forecasts made before the year's first result, against its last result.
WITH filed AS (
    SELECT DISTINCT ON (seq) Code, DiscDate, seq,
        date_trunc('month', {day:CurPerEn}) AS month,
        coalesce(DocType = 'EarnForecastRevision', false) AS revision, CurPerType,
        {parse:Sales}, {parse:OP}, {parse:FSales}, {parse:FOP}
    FROM fin_summary
    WHERE Code IS NOT NULL AND DiscDate IS NOT NULL
),
aimed AS (
    SELECT *, month + to_months(CASE WHEN revision THEN 0 WHEN CurPerType = '1Q' THEN 9 WHEN CurPerType = '2Q' THEN 6
        WHEN CurPerType = '3Q' THEN 3 WHEN CurPerType = 'FY' THEN 12 END) AS aim
    FROM filed
),
forecasts AS (
    SELECT Code, aim AS fy, 'Sales' AS measure, DiscDate, seq, FSales AS value FROM aimed
    UNION ALL SELECT Code, aim, 'OP', DiscDate, seq, FOP FROM aimed
),
results AS (
    SELECT Code, month AS fy, 'Sales' AS measure, DiscDate, seq, Sales AS value
    FROM filed WHERE CurPerType = 'FY' AND NOT revision
    UNION ALL SELECT Code, month, 'OP', DiscDate, seq, OP FROM filed WHERE CurPerType = 'FY' AND NOT revision
),
actuals AS (
    SELECT Code, fy, measure, min(DiscDate) AS known, arg_max(value, {'d': DiscDate, 's': seq}) AS actual
    FROM results WHERE value IS NOT NULL AND fy IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT a.Code, a.fy, a.measure, a.actual, count(*) AS forecasts,
        arg_min(f.value, {'d': f.DiscDate, 's': f.seq}) AS first_forecast,
        arg_max(f.value, {'d': f.DiscDate, 's': f.seq}) AS last_forecast
    FROM actuals a JOIN forecasts f
      ON f.Code = a.Code AND f.fy = a.fy AND f.measure = a.measure AND f.DiscDate < a.known
    WHERE f.value IS NOT NULL
    GROUP BY ALL
)
SELECT Code, last_day(fy) AS fy_end, measure, forecasts, first_forecast, last_forecast, actual,
    {div:(actual - first_forecast):abs(first_forecast)} * 100 AS first_error,
    {div:(actual - last_forecast):abs(last_forecast)} * 100 AS last_error
FROM compared
