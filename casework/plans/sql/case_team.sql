SELECT a.case_id, a.investigator_id, p.full_name, i.rank, a.role
FROM assignments a JOIN investigators i ON i.investigator_id = a.investigator_id
JOIN persons p ON p.person_id = i.person_id
ORDER BY a.case_id, a.investigator_id
