-- Every page's records, whatever the fetch's outcome: elements of the first list, as compact JSON.
WITH {page_verdicts}
SELECT p.response_id, p.endpoint, p.request_date, p.attempt, p.page_no,
    CAST(i.pos - 1 AS INTEGER) AS pos, CAST(i.item AS VARCHAR) AS record
FROM page_flags p,
    LATERAL (SELECT unnest(generate_series(1, len(items))) AS pos, unnest(items) AS item
             FROM (SELECT CAST(json_extract(p.body, '$."' || p.list_key || '"') AS JSON[]) AS items)) i
WHERE p.list_key IS NOT NULL
