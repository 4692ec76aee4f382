-- Records of each day's accepted /equities/bars/daily fetch; Date is the record's own.
WITH {page_verdicts}
SELECT response_id, request_date, attempt, page_no, pos, fetched_at,
    TRY_CAST(strptime(json_extract_string(item, '$.Date'), '%Y-%m-%d') AS DATE) AS Date,
    json_extract_string(item, '$.Code') AS Code,
    json_extract_string(item, '$.O') AS O,
    json_extract_string(item, '$.H') AS H,
    json_extract_string(item, '$.L') AS L,
    json_extract_string(item, '$.C') AS C,
    json_extract_string(item, '$.UL') AS UL,
    json_extract_string(item, '$.LL') AS LL,
    json_extract_string(item, '$.Vo') AS Vo,
    json_extract_string(item, '$.Va') AS Va,
    json_extract_string(item, '$.AdjFactor') AS AdjFactor,
    json_extract_string(item, '$.AdjC') AS AdjC
FROM accepted_items
WHERE endpoint = '/equities/bars/daily'
