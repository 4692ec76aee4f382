-- Records per endpoint and request day delivered by the accepted fetch (days with records only).
WITH {page_verdicts}
SELECT endpoint, request_date, attempt, records FROM verdicts WHERE accepted AND records > 0
