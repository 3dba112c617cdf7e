WITH ev AS (
  SELECT case_id, date_opened AS event_time, 'opened' AS event_type, case_id AS ref_id FROM cases
  UNION ALL SELECT case_id, date_closed, 'closed', case_id FROM cases
  UNION ALL SELECT case_id, assigned_date, 'assigned', investigator_id FROM assignments
  UNION ALL SELECT case_id, collection_date, 'evidence', evidence_id FROM evidence
  UNION ALL SELECT case_id, discovery_date, 'clue', clue_id FROM clues
  UNION ALL SELECT e.case_id, l.transfer_timestamp, 'transfer', l.transfer_id
            FROM custody_log l JOIN evidence e ON e.evidence_id = l.evidence_id)
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY event_time, event_type, ref_id) AS seq,
       event_time, event_type, ref_id
FROM ev WHERE event_time IS NOT NULL AND case_id IN (SELECT case_id FROM cases)
