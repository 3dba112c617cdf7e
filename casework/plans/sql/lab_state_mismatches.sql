SELECT l.request_id, l.evidence_id, l.state_id,
  CASE WHEN s.state_id IS NULL THEN 'missing' ELSE 'other_item' END AS problem
FROM lab_requests l LEFT JOIN physical_states s USING (state_id)
WHERE l.state_id IS NOT NULL AND (s.state_id IS NULL OR s.evidence_id <> l.evidence_id)
