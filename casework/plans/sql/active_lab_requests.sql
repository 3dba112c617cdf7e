SELECT r.request_id, e.type, c.title, r.analysis_type, r.requested_by,
       strftime(r.request_date, '%Y-%m-%d') AS request_date, r.status
FROM lab_requests r JOIN evidence e ON e.evidence_id = r.evidence_id
JOIN cases c ON c.case_id = e.case_id
WHERE r.status IN ('PENDING', 'IN_PROGRESS')
ORDER BY r.request_date NULLS LAST, r.request_id
