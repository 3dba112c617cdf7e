SELECT cl.clue_id, c.title, coalesce(CAST(cl.evidence_id AS VARCHAR), '—') AS evidence_id,
       cl.description, coalesce(strftime(cl.discovery_date, '%Y-%m-%d'), '—') AS discovery_date,
       coalesce(cl.recorded_by, '—') AS recorded_by
FROM clues cl JOIN cases c ON c.case_id = cl.case_id
ORDER BY cl.clue_id DESC
