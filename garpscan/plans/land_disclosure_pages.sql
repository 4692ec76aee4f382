-- Records of each day's accepted /fins/summary fetch, fields as delivered text.
WITH {page_verdicts}
SELECT response_id, request_date, attempt, page_no, pos,
    json_extract_string(item, '$.Code') AS Code,
    TRY_CAST(strptime(json_extract_string(item, '$.DiscDate'), '%Y-%m-%d') AS DATE) AS DiscDate,
    json_extract_string(item, '$.DiscTime') AS DiscTime,
    json_extract_string(item, '$.DiscNo') AS DiscNo,
    json_extract_string(item, '$.DocType') AS DocType,
    json_extract_string(item, '$.CurPerType') AS CurPerType,
    json_extract_string(item, '$.CurPerEn') AS CurPerEn,
    json_extract_string(item, '$.Sales') AS Sales,
    json_extract_string(item, '$.OP') AS OP,
    json_extract_string(item, '$.OdP') AS OdP,
    json_extract_string(item, '$.NP') AS NP,
    json_extract_string(item, '$.EPS') AS EPS,
    json_extract_string(item, '$.BPS') AS BPS,
    json_extract_string(item, '$.TA') AS TA,
    json_extract_string(item, '$.Eq') AS Eq,
    json_extract_string(item, '$.EqAR') AS EqAR,
    json_extract_string(item, '$.FSales') AS FSales,
    json_extract_string(item, '$.FOP') AS FOP,
    json_extract_string(item, '$.FNP') AS FNP,
    json_extract_string(item, '$.FEPS') AS FEPS
FROM accepted_items
WHERE endpoint = '/fins/summary'
