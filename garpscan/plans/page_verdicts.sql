-- Common table expressions: per-page flags and per-fetch verdicts of api_responses.
pages_parsed AS (
    SELECT * EXCLUDE (body, ok), CASE WHEN ok THEN body ELSE '{}' END AS body, ok AS json_ok
    FROM (
        SELECT *, coalesce(json_valid(body), false)
            AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT' AS ok
        FROM api_responses
    )
),
pages_keyed AS (
    SELECT *,
        CASE WHEN json_ok THEN list_filter(json_keys(body),
            lambda k: json_type(body, '$."' || k || '"') = 'ARRAY')[1] END AS list_key,
        CASE WHEN json_ok THEN json_extract_string(body, '$.pagination_key') END AS pagination_key
    FROM pages_parsed
),
page_flags AS (
    SELECT *,
        list_key IS NOT NULL AS has_list,
        coalesce(pagination_key, '') <> '' AS has_more,
        CASE WHEN list_key IS NOT NULL THEN json_array_length(body, '$."' || list_key || '"') ELSE 0 END AS n_items
    FROM pages_keyed
),
per_fetch AS (
    SELECT endpoint, request_date, attempt,
        count(*) AS pages,
        CAST(sum(n_items) AS BIGINT) AS records,
        bool_or(status >= 400) AS any_http_error,
        bool_or(NOT json_ok) AS any_bad_json,
        min(page_no) = 1 AND max(page_no) = count(DISTINCT page_no) AS no_gap,
        max({'p': page_no, 'c': has_list AND has_more}).c AS last_continues,
        max(fetched_at) AS last_fetched_at
    FROM page_flags
    GROUP BY endpoint, request_date, attempt
),
judged AS (
    SELECT *,
        CASE WHEN any_http_error THEN 'http_error'
             WHEN any_bad_json THEN 'bad_json'
             WHEN NOT no_gap THEN 'page_gap'
             WHEN last_continues THEN 'unfinished' END AS reason
    FROM per_fetch
),
verdicts AS (
    SELECT *, reason IS NULL AS complete,
        coalesce(reason IS NULL AND attempt = max(CASE WHEN reason IS NULL THEN attempt END)
            OVER (PARTITION BY endpoint, request_date), false) AS accepted
    FROM judged
),
accepted_pages AS (
    SELECT p.*
    FROM page_flags p JOIN verdicts v
      ON v.accepted AND v.endpoint = p.endpoint AND v.attempt = p.attempt
     AND v.request_date IS NOT DISTINCT FROM p.request_date
),
accepted_items AS (
    SELECT a.response_id, a.endpoint, a.request_date, a.attempt, a.page_no, a.fetched_at,
        CAST(i.pos - 1 AS INTEGER) AS pos, i.item
    FROM accepted_pages a,
        LATERAL (SELECT unnest(generate_series(1, len(items))) AS pos, unnest(items) AS item
                 FROM (SELECT CAST(json_extract(a.body, '$."' || a.list_key || '"') AS JSON[]) AS items)) i
    WHERE a.list_key IS NOT NULL
),
complete_items AS (
    SELECT a.response_id, a.endpoint, a.request_date, a.attempt, a.page_no, a.fetched_at,
        CAST(i.pos - 1 AS INTEGER) AS pos, i.item
    FROM page_flags a
    JOIN verdicts v
      ON v.complete AND v.endpoint = a.endpoint AND v.attempt = a.attempt
     AND v.request_date IS NOT DISTINCT FROM a.request_date,
        LATERAL (SELECT unnest(generate_series(1, len(items))) AS pos, unnest(items) AS item
                 FROM (SELECT CAST(json_extract(a.body, '$."' || a.list_key || '"') AS JSON[]) AS items)) i
    WHERE a.list_key IS NOT NULL
)
