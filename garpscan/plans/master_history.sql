-- Every distinct master record with the spans of complete fetches that hold it.
WITH landed AS (
    SELECT 'earlier' AS source, * FROM master_responses WHERE endpoint = '/listed/info'
    UNION ALL SELECT 'now', * FROM api_responses WHERE endpoint = '/listed/info'
),
valid AS (
    SELECT * EXCLUDE (body), json_valid(body) AND left(trim(body), 1) = '{' AS ok,
        CASE WHEN json_valid(body) AND left(trim(body), 1) = '{' THEN body ELSE '{}' END AS body
    FROM landed
),
keyed AS (
    SELECT *, list_filter(json_keys(body), lambda k: json_type(body, '$."' || k || '"') = 'ARRAY')[1] AS list_key FROM valid
),
fetches AS (
    SELECT source, attempt, max(fetched_at) AS landed
    FROM keyed
    GROUP BY source, attempt
    HAVING bool_and(status < 400 AND ok) AND min(page_no) = 1 AND max(page_no) = count(DISTINCT page_no)
       AND NOT max({'p': page_no, 'c': list_key IS NOT NULL AND coalesce(body ->> '$.pagination_key', '') <> ''}).c
),
moments AS (
    SELECT landed, row_number() OVER (ORDER BY landed) AS n, lead(landed) OVER (ORDER BY landed) AS next
    FROM (SELECT DISTINCT landed FROM fetches)
),
items AS (
    SELECT f.landed, unnest(CAST(json_extract(k.body, '$."' || k.list_key || '"') AS JSON[])) AS item
    FROM keyed k JOIN fetches f ON f.source = k.source AND f.attempt = k.attempt
    WHERE k.list_key IS NOT NULL
),
records AS (
    SELECT DISTINCT m.n, m.landed, m.next, item ->> '$.Code' AS Code, item ->> '$.NameEnglish' AS NameEnglish,
        item ->> '$.CoName' AS CoName, item ->> '$.SectorCode' AS SectorCode, item ->> '$.SectorName' AS SectorName,
        item ->> '$.MarketCode' AS MarketCode, item ->> '$.MarketName' AS MarketName,
        item ->> '$.ScaleCategory' AS ScaleCategory, TRY_CAST(item ->> '$.ListingDate' AS DATE) AS ListingDate
    FROM items i JOIN moments m ON m.landed = i.landed
),
series AS (
    SELECT *, n - row_number() OVER (PARTITION BY Code, NameEnglish, CoName, SectorCode, SectorName,
        MarketCode, MarketName, ScaleCategory, ListingDate ORDER BY n) AS s FROM records
)
SELECT Code, NameEnglish, CoName, SectorCode, SectorName, MarketCode, MarketName, ScaleCategory, ListingDate,
    min(landed) AS valid_from, arg_max_null(next, n) AS valid_to
FROM series
GROUP BY Code, NameEnglish, CoName, SectorCode, SectorName, MarketCode, MarketName, ScaleCategory, ListingDate, s
