SELECT l.transfer_id, l.evidence_id, coalesce(pf.full_name, '—') AS from_name, pt.full_name AS to_name,
       coalesce(l.access_type, '—') AS access_type, l.transfer_timestamp,
       CASE WHEN l.is_locked = 'Y' THEN 'Yes' ELSE 'No' END AS locked, coalesce(l.reason, '—') AS reason
FROM custody_log l JOIN persons pt ON pt.person_id = l.transferred_to_id
LEFT JOIN persons pf ON pf.person_id = l.transferred_from_id
ORDER BY l.transfer_id DESC
