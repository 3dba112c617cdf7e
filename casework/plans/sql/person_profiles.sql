SELECT 'suspect' AS role, s.suspect_id AS subtype_id, p.person_id, p.full_name, p.cnic,
       p.contact_number, p.address, s.threat_level, s.status,
       CAST(NULL AS VARCHAR) AS rank, CAST(NULL AS VARCHAR) AS department, CAST(NULL AS VARCHAR) AS batch_no
FROM suspects s JOIN persons p ON p.person_id = s.person_id
UNION ALL
SELECT 'investigator', i.investigator_id, p.person_id, p.full_name, p.cnic, p.contact_number,
       p.address, NULL, NULL, i.rank, i.department, i.batch_no
FROM investigators i JOIN persons p ON p.person_id = i.person_id
