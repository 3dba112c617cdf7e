WITH d AS (SELECT DISTINCT change_id, actor, op, target FROM admin_feed),
perm(target, roles, ops) AS (VALUES
  ('investigators', ['dba', 'supervisor'], ['add', 'edit', 'delete']),
  ('clues', ['dba', 'supervisor'], ['add', 'delete']), ('clues', ['investigator'], ['add']),
  ('case_records', ['dba', 'supervisor'], ['add', 'edit', 'delete']), ('case_records', ['investigator'], ['add', 'edit']),
  ('nominations', ['dba', 'supervisor', 'investigator'], ['add', 'edit']),
  ('users', ['dba'], ['add', 'edit'])),
r AS (SELECT d.change_id, d.actor, u.role,
        CASE WHEN u.username IS NULL THEN 'unknown_user'
             WHEN coalesce(u.is_active, 0) <> 1 THEN 'inactive_user'
             WHEN d.op NOT IN ('add', 'edit', 'delete') THEN 'invalid_op'
             WHEN NOT EXISTS (SELECT 1 FROM perm p WHERE p.target = d.target AND list_contains(p.roles, u.role) AND list_contains(p.ops, d.op))
               THEN 'not_permitted'
             ELSE 'allowed' END AS reason
      FROM d LEFT JOIN users u ON u.username = d.actor)
SELECT change_id, actor, role, reason = 'allowed' AS allowed, reason FROM r
