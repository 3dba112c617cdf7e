WITH t AS (
  SELECT case_id, collection_date AS t FROM evidence
  UNION ALL SELECT case_id, discovery_date FROM clues
  UNION ALL SELECT case_id, assigned_date FROM assignments
  UNION ALL SELECT e.case_id, l.transfer_timestamp FROM custody_log l JOIN evidence e ON e.evidence_id = l.evidence_id),
last AS (SELECT c.case_id, c.title, greatest(c.date_opened, coalesce(max(t.t), c.date_opened)) AS last_activity
         FROM cases c LEFT JOIN t ON t.case_id = c.case_id
         WHERE c.current_status = 'OPEN' GROUP BY c.case_id, c.title, c.date_opened)
SELECT case_id, title, last_activity,
       CAST(floor(date_diff('microsecond', last_activity, TIMESTAMP '2026-11-01 00:00:00') / 86400e6) AS BIGINT) AS idle_days
FROM last
WHERE date_diff('microsecond', last_activity, TIMESTAMP '2026-11-01 00:00:00') > 365 * 86400e6
