WITH d AS (SELECT DISTINCT change_id, actor, op, target, changed_at FROM change_feed),
u AS (SELECT * FROM users)
SELECT d.actor, CAST(d.changed_at AS DATE) AS day, count(*) AS n_changes,
       count(*) FILTER (WHERE op = 'add') AS n_add, count(*) FILTER (WHERE op = 'edit') AS n_edit,
       count(*) FILTER (WHERE op = 'delete') AS n_delete,
       count(*) FILTER (WHERE u.is_active = 1 AND (
          (d.target IN ('cases', 'suspects', 'evidence') AND u.role IN ('dba', 'supervisor') AND d.op IN ('add', 'edit', 'delete'))
       OR (d.target IN ('cases', 'suspects', 'evidence') AND u.role = 'investigator' AND d.op IN ('add', 'edit'))
       OR (d.target = 'evidence' AND u.role = 'lab_tech' AND d.op = 'edit')
       OR (d.target = 'custody_log' AND u.role IN ('dba', 'supervisor', 'investigator') AND d.op = 'add')
       OR (d.target = 'lab_requests' AND u.role IN ('dba', 'supervisor', 'investigator') AND d.op IN ('add', 'edit'))
       OR (d.target = 'lab_requests' AND u.role = 'lab_tech' AND d.op = 'edit'))) AS n_allowed
FROM d LEFT JOIN u ON u.username = d.actor
GROUP BY 1, 2
