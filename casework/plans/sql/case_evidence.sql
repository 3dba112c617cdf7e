SELECT case_id, evidence_id, type, status, description FROM evidence
