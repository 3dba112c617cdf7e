SELECT transfer_id, evidence_id, transfer_timestamp, expected_from, actual_from FROM (
  SELECT transfer_id, evidence_id, transfer_timestamp, transferred_from_id AS actual_from,
         lag(transferred_to_id) OVER w AS expected_from, row_number() OVER w AS rn
  FROM custody_log WINDOW w AS (PARTITION BY evidence_id ORDER BY transfer_timestamp, transfer_id))
WHERE rn > 1 AND (actual_from IS NULL OR actual_from <> expected_from)
