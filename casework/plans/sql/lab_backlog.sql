SELECT analysis_type,
       count(*) FILTER (WHERE status = 'PENDING') AS n_pending,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS n_in_progress,
       min(request_date) AS oldest_request,
       count(*) FILTER (WHERE request_date IS NULL) AS n_undated
FROM lab_requests WHERE status IN ('PENDING', 'IN_PROGRESS')
GROUP BY analysis_type
