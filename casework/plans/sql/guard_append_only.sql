SELECT DISTINCT change_id, target, op, op = 'add' AS accepted,
       CASE WHEN op = 'add' THEN NULL WHEN target = 'case_status_log' THEN -20001 ELSE -20002 END AS code
FROM change_feed WHERE target IN ('case_status_log', 'evidence_audit_log')
