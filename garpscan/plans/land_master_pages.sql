-- Records of the accepted /listed/info fetch, in delivered column order.
WITH {page_verdicts}
SELECT attempt, page_no, pos,
    json_extract_string(item, '$.Code') AS Code,
    json_extract_string(item, '$.NameEnglish') AS NameEnglish,
    json_extract_string(item, '$.CoName') AS CoName,
    json_extract_string(item, '$.SectorCode') AS SectorCode,
    json_extract_string(item, '$.SectorName') AS SectorName,
    json_extract_string(item, '$.MarketCode') AS MarketCode,
    json_extract_string(item, '$.MarketName') AS MarketName,
    json_extract_string(item, '$.ScaleCategory') AS ScaleCategory,
    TRY_CAST(strptime(json_extract_string(item, '$.ListingDate'), '%Y-%m-%d') AS DATE) AS ListingDate
FROM accepted_items
WHERE endpoint = '/listed/info'
