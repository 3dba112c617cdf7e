SELECT i.investigator_id,
       count(a.case_id) AS n_total,
       count(c.case_id) FILTER (WHERE c.current_status IN ('OPEN', 'PENDING')) AS n_active,
       count(a.case_id) FILTER (WHERE a.role = 'Lead') AS n_lead
FROM investigators i
LEFT JOIN assignments a ON a.investigator_id = i.investigator_id
LEFT JOIN cases c ON c.case_id = a.case_id
GROUP BY i.investigator_id
