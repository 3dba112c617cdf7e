SELECT l.transfer_id, l.evidence_id, e.type, coalesce(pf.full_name, '—') AS from_name,
       pt.full_name AS to_name, l.access_type, l.transfer_timestamp,
       CASE WHEN l.is_locked = 'Y' THEN 'Yes' ELSE 'No' END AS locked
FROM custody_log l JOIN evidence e ON e.evidence_id = l.evidence_id
JOIN persons pt ON pt.person_id = l.transferred_to_id
LEFT JOIN persons pf ON pf.person_id = l.transferred_from_id
ORDER BY l.evidence_id, l.transfer_timestamp, l.transfer_id
