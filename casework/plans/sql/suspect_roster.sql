SELECT s.suspect_id, p.full_name, p.cnic, coalesce(p.contact_number, '—') AS contact_number,
       s.threat_level, s.status
FROM suspects s JOIN persons p ON p.person_id = s.person_id
ORDER BY s.suspect_id
