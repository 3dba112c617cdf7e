WITH people AS (
  SELECT transferred_to_id AS person_id FROM custody_log
  UNION SELECT transferred_from_id FROM custody_log WHERE transferred_from_id IS NOT NULL)
SELECT p.person_id,
       (SELECT count(*) FROM custody_log l WHERE l.transferred_to_id = p.person_id) AS n_received,
       (SELECT count(*) FROM custody_log l WHERE l.transferred_from_id = p.person_id) AS n_sent,
       (SELECT count(DISTINCT evidence_id) FROM custody_log l WHERE l.transferred_to_id = p.person_id) AS n_items,
       (SELECT min(transfer_timestamp) FROM custody_log l WHERE l.transferred_to_id = p.person_id) AS first_received,
       (SELECT max(transfer_timestamp) FROM custody_log l WHERE l.transferred_to_id = p.person_id) AS last_received
FROM people p
