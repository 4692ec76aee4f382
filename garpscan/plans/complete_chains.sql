-- Verdict on every landed fetch and which one is accepted per endpoint and day.
WITH {page_verdicts}
SELECT endpoint, request_date, attempt, pages, complete, reason, accepted FROM verdicts
