SELECT es.evidence_id, es.suspect_id, p.full_name, s.threat_level, s.status, e.type, e.description,
       es.link_status, es.link_reason
FROM evidence_links es JOIN suspects s ON s.suspect_id = es.suspect_id
JOIN persons p ON p.person_id = s.person_id
JOIN evidence e ON e.evidence_id = es.evidence_id
ORDER BY s.threat_level DESC NULLS FIRST, p.full_name, es.evidence_id, es.suspect_id
