WITH d AS (SELECT DISTINCT change_id, actor, op, target FROM change_feed),
perm(target, role, op) AS (VALUES
  ('cases','dba','add'),('cases','dba','edit'),('cases','dba','delete'),
  ('cases','supervisor','add'),('cases','supervisor','edit'),('cases','supervisor','delete'),
  ('cases','investigator','add'),('cases','investigator','edit'),
  ('suspects','dba','add'),('suspects','dba','edit'),('suspects','dba','delete'),
  ('suspects','supervisor','add'),('suspects','supervisor','edit'),('suspects','supervisor','delete'),
  ('suspects','investigator','add'),('suspects','investigator','edit'),
  ('evidence','dba','add'),('evidence','dba','edit'),('evidence','dba','delete'),
  ('evidence','supervisor','add'),('evidence','supervisor','edit'),('evidence','supervisor','delete'),
  ('evidence','investigator','add'),('evidence','investigator','edit'),('evidence','lab_tech','edit'),
  ('custody_log','dba','add'),('custody_log','supervisor','add'),('custody_log','investigator','add'),
  ('lab_requests','dba','add'),('lab_requests','dba','edit'),('lab_requests','supervisor','add'),
  ('lab_requests','supervisor','edit'),('lab_requests','investigator','add'),
  ('lab_requests','investigator','edit'),('lab_requests','lab_tech','edit')),
r AS (SELECT d.change_id, d.actor, u.role,
        CASE WHEN u.username IS NULL THEN 'unknown_user'
             WHEN coalesce(u.is_active, 0) <> 1 THEN 'inactive_user'
             WHEN d.op NOT IN ('add', 'edit', 'delete') THEN 'invalid_op'
             WHEN NOT EXISTS (SELECT 1 FROM perm p WHERE p.target = d.target AND p.role = u.role AND p.op = d.op)
               THEN 'not_permitted'
             ELSE 'allowed' END AS reason
      FROM d LEFT JOIN users u ON u.username = d.actor)
SELECT change_id, actor, role, reason = 'allowed' AS allowed, reason FROM r
