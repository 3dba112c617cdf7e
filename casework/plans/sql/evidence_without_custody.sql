SELECT evidence_id, case_id, type, status, collection_date FROM evidence e
WHERE NOT EXISTS (SELECT 1 FROM custody_log l WHERE l.evidence_id = e.evidence_id)
