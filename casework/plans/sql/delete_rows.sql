WITH d AS (SELECT DISTINCT change_id, target, row_id FROM change_feed
           WHERE op = 'delete' AND target IN ('cases', 'evidence')),
s AS (
  SELECT d.*,
    CASE WHEN d.target = 'cases' THEN d.row_id IN (SELECT case_id FROM cases)
         ELSE d.row_id IN (SELECT evidence_id FROM evidence) END AS stored,
    CASE WHEN d.target = 'cases' THEN
           CASE WHEN d.row_id IN (SELECT case_id FROM evidence) THEN 'blocked:evidence'
                WHEN d.row_id IN (SELECT case_id FROM clues) THEN 'blocked:clues'
                WHEN d.row_id IN (SELECT case_id FROM assignments) THEN 'blocked:assignments' END
         ELSE
           CASE WHEN d.row_id IN (SELECT evidence_id FROM clues WHERE evidence_id IS NOT NULL) THEN 'blocked:clues'
                WHEN d.row_id IN (SELECT evidence_id FROM custody_log) THEN 'blocked:custody_log'
                WHEN d.row_id IN (SELECT evidence_id FROM evidence_links) THEN 'blocked:evidence_links'
                WHEN d.row_id IN (SELECT evidence_id FROM lab_requests) THEN 'blocked:lab_requests' END
    END AS block,
    row_number() OVER (PARTITION BY d.target, d.row_id ORDER BY d.change_id) AS rn
  FROM d)
SELECT change_id, target, row_id,
       CASE WHEN NOT coalesce(stored, false) THEN 'unknown' WHEN block IS NOT NULL THEN block
            WHEN rn > 1 THEN 'unknown' ELSE 'deleted' END AS outcome
FROM s
