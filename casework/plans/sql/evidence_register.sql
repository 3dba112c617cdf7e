SELECT e.evidence_id, c.title, e.type, e.status, coalesce(e.collected_by, '—') AS collected_by,
       coalesce(strftime(e.collection_date, '%Y-%m-%d'), '—') AS collection_date
FROM evidence e JOIN cases c ON c.case_id = e.case_id
ORDER BY e.evidence_id DESC
