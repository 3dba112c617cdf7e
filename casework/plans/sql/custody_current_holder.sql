SELECT evidence_id, holder_id, since, last_transfer_id, n_transfers FROM (
  SELECT evidence_id, transferred_to_id AS holder_id, transfer_timestamp AS since,
         transfer_id AS last_transfer_id, count(*) OVER (PARTITION BY evidence_id) AS n_transfers,
         row_number() OVER (PARTITION BY evidence_id ORDER BY transfer_timestamp DESC, transfer_id DESC) AS rn
  FROM custody_log) WHERE rn = 1
