SELECT (SELECT count(*) FROM cases) AS total_cases,
       (SELECT count(*) FROM cases WHERE current_status = 'OPEN') AS open_cases,
       (SELECT count(*) FROM evidence) AS total_evidence,
       (SELECT count(*) FROM suspects) AS suspects,
       (SELECT count(*) FROM investigators) AS investigators,
       (SELECT count(*) FROM lab_requests) AS lab_requests
