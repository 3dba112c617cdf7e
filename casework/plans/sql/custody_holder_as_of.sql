SELECT evidence_id, holder_id, since FROM (
  SELECT evidence_id, transferred_to_id AS holder_id, transfer_timestamp AS since,
         row_number() OVER (PARTITION BY evidence_id ORDER BY transfer_timestamp DESC, transfer_id DESC) AS rn
  FROM custody_log WHERE transfer_timestamp <= TIMESTAMP '2025-01-01 00:00:00') WHERE rn = 1
