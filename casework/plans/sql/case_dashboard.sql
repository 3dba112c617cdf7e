SELECT c.case_id, c.title, c.current_status, strftime(c.date_opened, '%Y-%m-%d') AS date_opened,
       count(DISTINCT a.investigator_id) AS n_investigators,
       count(DISTINCT e.evidence_id) AS n_evidence,
       count(DISTINCT cl.clue_id) AS n_clues
FROM cases c
LEFT JOIN assignments a ON a.case_id = c.case_id
LEFT JOIN evidence e ON e.case_id = c.case_id
LEFT JOIN clues cl ON cl.case_id = c.case_id
GROUP BY c.case_id, c.title, c.current_status, c.date_opened
ORDER BY c.date_opened DESC, c.case_id
