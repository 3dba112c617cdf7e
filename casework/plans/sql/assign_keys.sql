WITH a AS (SELECT DISTINCT change_id, target, row_id FROM change_feed
           WHERE op = 'add' AND target IN ('cases', 'evidence', 'custody_log', 'lab_requests', 'suspects')),
ids AS (SELECT 'cases' AS target, case_id AS id FROM cases
        UNION ALL SELECT 'evidence', evidence_id FROM evidence
        UNION ALL SELECT 'custody_log', transfer_id FROM custody_log
        UNION ALL SELECT 'lab_requests', request_id FROM lab_requests
        UNION ALL SELECT 'suspects', suspect_id FROM suspects
        UNION ALL SELECT target, row_id FROM a),
hw AS (SELECT target, coalesce(max(id), 0) AS high FROM ids GROUP BY target)
SELECT a.change_id, a.target,
       coalesce(a.row_id, hw.high + row_number() OVER (PARTITION BY a.target, a.row_id IS NULL
                                                      ORDER BY a.change_id)) AS assigned_id,
       a.row_id IS NOT NULL AS supplied
FROM a JOIN hw ON hw.target = a.target
