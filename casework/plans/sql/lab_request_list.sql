SELECT request_id, evidence_id, analysis_type, requested_by, request_date, status
FROM lab_requests ORDER BY request_id DESC
