SELECT e.evidence_id,
       count(l.transfer_id) AS n_transfers,
       (SELECT count(DISTINCT x) FROM (
           SELECT transferred_to_id AS x FROM custody_log c WHERE c.evidence_id = e.evidence_id
           UNION ALL SELECT transferred_from_id FROM custody_log c WHERE c.evidence_id = e.evidence_id)) AS n_handlers,
       min(l.transfer_timestamp) AS first_transfer, max(l.transfer_timestamp) AS last_transfer,
       count(*) FILTER (WHERE l.is_locked = 'Y') AS n_locked
FROM evidence e LEFT JOIN custody_log l ON l.evidence_id = e.evidence_id
GROUP BY e.evidence_id
